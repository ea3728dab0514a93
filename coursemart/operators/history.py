"""Version history (SCD Type 2) of re-sent and corrected sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from coursemart.operators.sequences import Sequences
from coursemart.schemas import SALE_KEY, SALE_VALUES


def detect_version_changes(sales: DataFrame) -> Sequences:
    """Return cleaned records that differ from the sale's previous record, added as ``old``."""
    records = Sequences.of(sales, SALE_KEY, ["seq"]).with_previous("old", SALE_VALUES)
    return records.where(~col("old").eqNullSafe(struct(*SALE_VALUES)))


def build_version_history(sales: DataFrame) -> DataFrame:
    """Return every version of each sale with its version number and validity interval."""
    versions = (
        detect_version_changes(
            sales.select(*SALE_KEY, "seq", "received_at", *SALE_VALUES)
        )
        .with_running_sum("version_no", lit(1))
        .with_next("successor", ["received_at"])
    )
    return versions.rows().select(
        *SALE_KEY,
        col("version_no").cast("int"),
        *SALE_VALUES,
        col("received_at").alias("valid_from"),
        col("successor.received_at").alias("valid_to"),
    )
