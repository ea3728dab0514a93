"""Test partial broadcast of a postal lookup that exceeds the size limit. Data is synthetic."""

from datetime import date

import pytest

from coursemart.operators import enrichment
from coursemart.operators.joins import LOOKUP_BYTES_SETTING
from coursemart.plans.warehouse import REPLAY_TIMESTAMP
from coursemart.schemas import (
    HOLIDAY_LOOKUP,
    LOCATION,
    POSTAL_LOOKUP,
    STAGED_ENGAGEMENT,
    STAGED_SALES,
)
from tests.support import settings, to_sorted_tuples

LOCATIONS = {
    "often": ("Alfa", "ZA", None),
    "twice": ("Beta", "ZB", "Sul"),
    "once": (None, "ZC", ""),
    "never": ("Delta", "ZD", "Leste"),
}
POSTAL_CODES = ["often"] * 9 + ["twice", "twice", "once", "unknown", None]


def enriched(spark):
    sale_date = date(2024, 3, 1)
    sales = [
        (
            seq,
            1,
            f"S{seq * 7 % 5}",
            f"student {seq % 2}",
            sale_date,
            "2024-03",
            None,
            "Redes",
            code,
        )
        for seq, code in enumerate(POSTAL_CODES)
    ]
    postal_df = spark.createDataFrame(
        [(code, *location) for code, location in LOCATIONS.items()], POSTAL_LOOKUP
    )
    report_df = enrichment.enrich_sales(
        spark.createDataFrame(sales, STAGED_SALES),
        spark.createDataFrame(
            [("student 1", "2024-03", 1, 2.5, 10.0)], STAGED_ENGAGEMENT
        ),
        postal_df,
        spark.createDataFrame([], HOLIDAY_LOOKUP),
        REPLAY_TIMESTAMP,
    )
    return report_df, postal_df


@pytest.mark.parametrize(("lookup_bytes", "shuffled"), [(0, 14), (100, 5), (250, 2)])
def test_only_sales_with_rare_codes_are_shuffled_by_code(
    spark, monkeypatch, lookup_bytes, shuffled
):
    row_counts = []
    add_location = enrichment.add_location

    def spy_add_location(sales, *args):
        row_counts.append(sales.count())
        return add_location(sales, *args)

    monkeypatch.setattr(enrichment, "add_location", spy_add_location)
    with settings(spark, {LOOKUP_BYTES_SETTING: lookup_bytes}):
        report_df, _ = enriched(spark)
    assert row_counts == [shuffled]
    assert to_sorted_tuples(report_df, "seq", "horas_assistidas", *LOCATION) == [
        (seq, 2.5 if seq % 2 else None, *LOCATIONS.get(code, (None, None, None)))
        for seq, code in enumerate(POSTAL_CODES)
    ]
