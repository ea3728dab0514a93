"""Format conversations as training windows that fit a token budget.

Each turn is serialized as ``<turn>role<says>text</turn>`` followed by a newline. Within roles and
texts, these three control tokens are escaped with an extra backslash after the ``<``, which
`unescape` removes; all other content is unchanged.

Prefix sums of token counts give each turn's offset in its conversation. A window contains the
initial system turn, a few earlier turns as history, and as many new turns as fit. The loss covers
only new assistant turns, so each is trained on exactly once. Conversations are first split into
*sections* of a few dozen windows, so even a very long one is never collected in one row or task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from coursemart.llm.frames import null_to_empty
from coursemart.operators.sequences import Sequences

_OPEN = "<turn>"
_SAYS = "<says>"
_CLOSE = "</turn>\n"
_CONTROL_TOKEN_SUFFIX = r"(\\*+(?:/?turn|says)>)"
_TURN = f"(?s){_OPEN}(.*?){_SAYS}(.*?){_CLOSE}"
# Per-turn overhead: three control tokens and the role.
_TEMPLATE_TOKENS = 4
_BUDGETS_PER_SECTION = 32


def escape(text: Column) -> Column:
    """Escape all control tokens in ``text``."""
    return regexp_replace(text, "<" + _CONTROL_TOKEN_SUFFIX, r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, r"<\\" + _CONTROL_TOKEN_SUFFIX, "<$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four characters of a word and one per symbol."""
    return regexp_count(text, lit(r"(?U)\w{1,4}|[^\w\s]"))


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build one row per training window from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has a ``conv_id``, formatted ``text`` and ``tokens`` count. ``start`` is the token
    offset of its first new turn and serves as the sort key. The first ``repeated_turns`` turns come
    from earlier windows: the system turn, plus whole turns totalling at most ``history`` tokens.
    ``loss_spans`` gives the zero-based ``start`` and ``length`` of each target text in code points.
    Turns are never truncated, so one that cannot fit ``budget`` gets an ``over_budget`` window.

    Null roles and texts are treated as empty, and null IDs form one conversation. Turns are sorted
    by number (nulls last), then by role and text. Duplicate rows count as separate turns. Empty
    input returns no rows, and other columns are ignored. ``turns`` is read twice.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be from 0 to less than the budget")
    sections = _split_into_sections(
        _add_turn_offsets(turns, count_tokens), budget * _BUDGETS_PER_SECTION, history
    )
    capacity = budget - zeroifnull(col("system.end"))
    spans = sections.select(
        "conv_id", "system", inline(_compute_window_spans(capacity, history))
    )

    system = col("system")
    window_turns = col("turns")
    needs_system = system.isNotNull() & (window_turns[0]["start"] > 0)
    windows = spans.withColumn(
        "turns",
        when(needs_system, array_prepend(window_turns, system)).otherwise(window_turns),
    )
    token_count = aggregate(
        window_turns, lit(0).cast("long"), lambda acc, t: acc + t["end"] - t["start"]
    )
    return windows.select(
        "conv_id",
        "start",
        array_join(transform(window_turns, _format_turn), "").alias("text"),
        token_count.alias("tokens"),
        size(F.filter(window_turns, lambda turn: turn["start"] < col("start"))).alias(
            "repeated_turns"
        ),
        _compute_loss_spans(window_turns, col("start")).alias("loss_spans"),
        (token_count > budget).alias("over_budget"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add unescaped ``new_turns`` and ``loss_text`` columns."""
    text = col("text")
    roles, texts = (regexp_extract_all(text, lit(_TURN), group) for group in (1, 2))

    def parse_turn(role: Column, content: Column) -> Column:
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(substring(text, span["start"] + 1, span["length"]))

    new_turns = F.filter(
        zip_with(roles, texts, parse_turn), lambda _, i: i >= col("repeated_turns")
    )
    loss_text = array_join(transform("loss_spans", extract_target), "")
    return windows.withColumns({"new_turns": new_turns, "loss_text": loss_text})


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the `parse_windows` output.

    Used to verify an export. A digest cannot be computed in parts, so unlike formatting, this
    holds a whole conversation in memory.
    """

    def to_plain_text(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def compute_digest(column: str) -> Column:
        sorted_values = sort_array(collect_list(struct("start", column)))[column]
        return sha2(array_join(sorted_values, ""), 256)

    return (
        parse_windows(windows)
        .withColumn("plain", array_join(transform("new_turns", to_plain_text), ""))
        .groupBy("conv_id")
        .agg(
            F.sum(size("new_turns")).alias("n_turns"),
            compute_digest("plain").alias("turns_sha256"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            compute_digest("loss_text").alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )


def _add_turn_offsets(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each escaped ``turn`` with token offsets and its conversation's ``system`` turn."""
    df = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (count_tokens(null_to_empty("text")).cast("long") + _TEMPLATE_TOKENS).alias(
            "tokens"
        ),
    )
    start = col("end") - col("tokens")
    turn = struct(
        start.alias("start"),
        "end",
        escape(col("role")).alias("role"),
        escape(col("text")).alias("text"),
    )
    return (
        Sequences.of_stored(df, ["conv_id"], ["unnumbered", "turn", "role", "text"])
        .with_running_sum("end", col("tokens"))
        .with_running_max(
            "system", when((start == 0) & (col("role") == "system"), turn)
        )
        .rows()
        .select("conv_id", "system", turn.alias("turn"))
    )


def _split_into_sections(turns: DataFrame, length: int, history: int) -> DataFrame:
    """Group turns by start offset into ``length``-token sections with a ``history`` lookback."""
    start = col("turn.start")
    section_starts = (offset - offset % length for offset in (start, start + history))
    return (
        turns.withColumn(
            "section_start", explode(array_distinct(array(*section_starts)))
        )
        .groupBy("conv_id", "section_start")
        .agg(
            F.max("system").alias("system"),
            sort_array(collect_list("turn")).alias("turns"),
        )
    )


def _compute_window_spans(capacity: Column, history: int) -> Column:
    """Return a section's windows, each with its first new turn's ``start`` and all ``turns``."""
    turns = col("turns")

    def extend_spans(spans: Column, turn: Column) -> Column:
        min_start = least(
            turn["start"], greatest(turn["start"] - history, turn["end"] - capacity)
        )
        first_start = array_min(
            F.filter(turns["start"], lambda start: start >= min_start)
        )
        # The system turn is budgeted separately, so a span that starts with it extends further.
        max_end = greatest(first_start, col("system.end")) + capacity
        new_span = struct(
            turn["start"].alias("start"),
            first_start.alias("first"),
            greatest(max_end, turn["end"]).alias("reach"),
        )
        fits_last_span = turn["end"] <= try_element_at(spans, lit(-1))["reach"]
        return when(fits_last_span, spans).otherwise(array_append(spans, new_span))

    def attach_turns(span: Column) -> Column:
        window_turns = F.filter(
            turns, lambda t: (t["start"] >= span["first"]) & (t["end"] <= span["reach"])
        )
        return struct(span["start"].alias("start"), window_turns.alias("turns"))

    new_turns = F.filter(turns, lambda turn: turn["start"] >= col("section_start"))
    empty_spans = array().cast("array<struct<start:bigint,first:bigint,reach:bigint>>")
    return transform(aggregate(new_turns, empty_spans, extend_spans), attach_turns)


def _format_turn(turn: Column) -> Column:
    return concat(lit(_OPEN), turn["role"], lit(_SAYS), turn["text"], lit(_CLOSE))


def _compute_loss_spans(turns: Column, first_new_offset: Column) -> Column:
    def update_state(state: Column, turn: Column) -> Column:
        start = state["written"] + len(_OPEN) + F.length(turn["role"]) + len(_SAYS)
        length = F.length(turn["text"])
        spans = state["spans"]
        is_target = (turn["role"] == "assistant") & (turn["start"] >= first_new_offset)
        updated_spans = array_append(
            spans, struct(start.alias("start"), length.alias("length"))
        )
        return struct(
            (start + length + len(_CLOSE)).alias("written"),
            when(is_target, updated_spans).otherwise(spans).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start:int,length:int>>")
    initial_state = struct(lit(0).alias("written"), empty_spans.alias("spans"))
    return aggregate(turns, initial_state, update_state, lambda state: state["spans"])
