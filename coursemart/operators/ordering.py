"""Sorting a report for export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, nullif

from coursemart.functions.dates import to_year_month
from coursemart.operators.enrichment import select_lookup_keys, merge_location
from coursemart.operators.joins import fits_broadcast, select_most_used_entries

# Including seq lets range partitioning split a heavily duplicated sale id across partitions.
_SORT_COLUMNS = ("id_transacao", "seq")


def sort_by_sale_id(report: DataFrame, postal_lookup: DataFrame) -> DataFrame:
    """Sort a materialized ``report``, enriched from ``postal_lookup``, by ascending sale id.

    To reduce shuffle size, the month and as many locations as can be broadcast are removed first,
    then restored from the date and postal code after the shuffle.
    """
    small_lookup_df = postal_lookup
    if not fits_broadcast(postal_lookup):
        small_lookup_df = select_most_used_entries(
            postal_lookup, select_lookup_keys(report), ["cep"]
        )
    pruned_df = merge_location(report, small_lookup_df, nullif).drop("mes_referencia")
    return (
        merge_location(
            pruned_df.repartitionByRange(*_SORT_COLUMNS), small_lookup_df, coalesce
        )
        .withColumn("mes_referencia", to_year_month(col("data_transacao")))
        .select(*report.columns)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
