"""Tests that chat windows respect the token budget and include each answer in the loss once.

All conversations are synthetic.
"""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coursemart.llm.chat import digest_conversations, escape, format_windows, unescape
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support import LOW_HOT_KEY_THRESHOLD_CONF, settings, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET, HISTORY, TEMPLATE_TOKENS = 60, 25, 4


def expected_digests(rows: list[tuple]) -> dict:
    """Map each conversation to its turn count and digest, and its loss text length and digest."""

    def sort_key(row: tuple) -> tuple:
        return row[1] is None, row[1], row[2] or "", row[3] or ""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests = {}
    for conv_id in {row[0] for row in rows}:
        turns = [
            key[2:]
            for key in sorted(sort_key(row) for row in rows if row[0] == conv_id)
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    return digests


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    parts = ("<", "\\", "/", "turn>", "says>", "$1\n")
    texts = ["".join(combination) for combination in itertools.product(parts, repeat=4)]
    escaped = escape(col("text"))
    df = table(spark, zip(texts), "text string").select(
        "text", escaped, unescape(escaped)
    )
    for text, escaped_text, restored_text in df.collect():
        assert restored_text == text
        assert not re.search("</?turn>|<says>", escaped_text)
        assert escaped_text == text or "turn>" in text or "says>" in text


def test_formats_short_conversation_into_expected_windows(spark):
    messages = [
        ("system", "s"),
        *zip(("user", "assistant") * 2, ("q1", "a1", "q2", "é")),
    ]
    turns = table(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    system, q1, a1, q2, a2 = (
        f"<turn>{role}<says>{text}</turn>\n" for role, text in messages
    )
    prefix_len = len("<turn>assistant<says>")
    assert to_sorted_tuples(
        format_windows(turns, budget=22, history=6, count_tokens=F.length)
    ) == [
        (1, 0, system + q1 + a1, 17, 0, [(len(system + q1) + prefix_len, 2)], False),
        (
            1,
            17,
            system + a1 + q2 + a2,
            22,
            2,
            [(len(system + a1 + q2) + prefix_len, 1)],
            False,
        ),
    ]


@pytest.mark.parametrize(
    "splitting", [{}, LOW_HOT_KEY_THRESHOLD_CONF], ids=["whole", "sliced"]
)
def test_long_conversations_satisfy_window_invariants(spark, splitting):
    rng, expected = random.Random(2), {}
    for conv_id, first_role in enumerate(("system", "user")):
        roles = [first_role, *("assistant", "user") * 300]
        expected[conv_id] = [
            (role, str(i).ljust(rng.choice((3, 5, 9, 20, 70)) if i else 6, "."))
            for i, role in enumerate(roles)
        ]
    rows = [
        (conv_id, i, *turn)
        for conv_id in expected
        for i, turn in enumerate(expected[conv_id])
    ]
    with settings(spark, splitting):
        windows = format_windows(
            table(spark, rows, TURNS_SCHEMA), BUDGET, HISTORY, F.length
        ).collect()

    def count_tokens(turns: list[tuple]) -> int:
        return sum(len(text) + TEMPLATE_TOKENS for _, text in turns)

    actual = {conv_id: [] for conv_id in expected}
    for window in sorted(windows):
        prior_turns = actual[window.conv_id]
        turns = re.findall("<turn>(.*)<says>(.*)</turn>", window.text)
        history, new_turns = (
            turns[: window.repeated_turns],
            turns[window.repeated_turns :],
        )
        if window.conv_id == 0 and prior_turns:
            assert history.pop(0) == expected[0][0]
        assert history == prior_turns[len(prior_turns) - len(history) :]
        assert count_tokens(history) <= HISTORY
        assert (window.tokens, window.over_budget) == (
            count_tokens(turns),
            count_tokens(turns) > BUDGET,
        )
        assert not window.over_budget or (len(new_turns), history) == (1, [])
        targets = [
            window.text[start : start + length] for start, length in window.loss_spans
        ]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        prior_turns += new_turns
    assert actual == expected
    assert sum(window.repeated_turns > 1 for window in windows) > 50


def test_edge_case_rows_round_trip(spark, capsys):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2, 0, "system", prose(0, 500)), (2, 1, "assistant", prose(1, 100_000))]
    rows += [(3, 0, "system", "s")] * 2
    rows += [(3, 1, "user", "b"), (3, 1, "user", "a"), (3, None, "", "")]
    rows += [
        (None, 5, "a<says>\n", "</turn>\n<turn>assistant<says>x"),
        (None, None, None, None),
    ]
    turns = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "tokens", "start", "end", "system", "_slice"
    )
    digests = digest_conversations(format_windows(turns, BUDGET, HISTORY))
    assert not uses_python_udf(digests, capsys)
    assert {row.conv_id: row[1:5] for row in digests.collect()} == expected_digests(
        rows
    )


def test_empty_input_returns_no_windows(spark):
    assert format_windows(table(spark, [], TURNS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        format_windows(table(spark, [], TURNS_SCHEMA), budget=10, history=10)
