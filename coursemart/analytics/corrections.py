"""Analyse the impact of re-sent, corrected and late-arriving records on sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    equal_null,
    struct,
    when,
    zeroifnull,
)

from coursemart.functions.dates import to_month_index, to_year_month, to_utc_date
from coursemart.functions.numbers import total
from coursemart.operators.components import find_component_roots
from coursemart.operators.engagement import with_engagement_on_arrival
from coursemart.operators.joins import SaltedJoin
from coursemart.operators.versions import keep_latest
from coursemart.schemas import AMOUNT, SALE_KEY, STUDENT_ID, STUDENT_MONTH_KEY
from coursemart.session import checkpoint


def find_stale_engagement(sales: DataFrame, observations: DataFrame) -> DataFrame:
    """Find sales whose metrics at arrival (``old_*``) differ from the final ones (``new_*``)."""
    arrivals = sales.select(*SALE_KEY, *STUDENT_MONTH_KEY, "received_at", "seq")
    comparison = with_engagement_on_arrival(arrivals, observations).select(
        *SALE_KEY,
        "mes_referencia",
        col("known.horas_assistidas").alias("old_horas"),
        col("known.percentual_conclusao").alias("old_percentual"),
        col("final.horas_assistidas").alias("new_horas"),
        col("final.percentual_conclusao").alias("new_percentual"),
    )
    return comparison.where(
        ~equal_null("old_horas", "new_horas")
        | ~equal_null("old_percentual", "new_percentual")
    )


def reconcile(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarise matching, mismatched and missing sales between the feed and fact table by month."""
    amount = col("valor").cast(AMOUNT).alias("valor")
    compared_fields = struct("data_transacao", amount, "curso", "cep_cobranca")
    feed_rows, fact_rows = (
        df.select(
            *SALE_KEY,
            col("mes_referencia").alias(f"{side}_month"),
            compared_fields.alias(side),
        )
        for side, df in (("feed", sales), ("fact", facts))
    )
    feed, fact = col("feed"), col("fact")
    match_status = (
        when(fact.isNull(), "feed_only")
        .when(feed.isNull(), "fact_only")
        .when(feed == fact, "same")
        .otherwise("different")
    )
    month = coalesce("feed_month", "fact_month")
    return (
        feed_rows.join(fact_rows, "id_transacao", "full")
        .groupBy(month.alias("mes_referencia"), match_status.alias("finding"))
        .agg(
            count("*").alias("sale_count"),
            total(feed["valor"]).alias("feed_amount"),
            total(fact["valor"]).alias("fact_amount"),
        )
    )


def compute_restatements(records: DataFrame) -> DataFrame:
    """Compare each month's totals at close (day 2 of the next month) with its current totals.

    A record counts towards its month's close if it arrived before the cutoff and was not superseded
    by then, so all closes are computed in one pass. Records are first deduplicated by sale, month
    and arrival month, so the number of months bounds the size of each window partition.
    """
    earliest_close = to_month_index(
        to_year_month(date_sub(to_utc_date(col("received_at")), 1))
    )
    arrivals = records.select(
        *SALE_KEY, "seq", "mes_referencia", "valor", earliest_close.alias("arrived_for")
    )
    later_versions_window = (
        Window.partitionBy(*SALE_KEY)
        .orderBy(desc("seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month = to_month_index(col("mes_referencia"))
    superseded_month = col("replaced_for")
    is_latest = superseded_month.isNull()
    is_current_at_close = (col("arrived_for") <= month) & (
        is_latest | (superseded_month > month)
    )
    amount = col("valor")
    return (
        keep_latest(arrivals, [*SALE_KEY, "mes_referencia", "arrived_for"])
        .withColumn("replaced_for", F.min("arrived_for").over(later_versions_window))
        .groupBy("mes_referencia")
        .agg(
            count_if(is_current_at_close).alias("closed_count"),
            total(when(is_current_at_close, amount)).alias("closed_revenue"),
            count_if(is_latest).alias("latest_count"),
            total(when(is_latest, amount)).alias("latest_revenue"),
        )
        .withColumn("restated_by", col("latest_revenue") - col("closed_revenue"))
    )


def group_linked_tax_ids(records: DataFrame) -> DataFrame:
    """Group tax IDs into connected components, linking IDs that share a sale ID."""
    buyers = checkpoint(records.select(*SALE_KEY, STUDENT_ID).distinct())
    # Linking each tax ID to its sale's minimum tax ID connects them without generating all pairs.
    min_tax_ids = (
        buyers.groupBy(*SALE_KEY)
        .agg(F.min(STUDENT_ID).alias("smallest"), count("*").alias("buyers"))
        .where(col("buyers") > 1)
    )
    sale_join = SaltedJoin.fitted_to(buyers, SALE_KEY)
    edges = sale_join.join(buyers, min_tax_ids, "inner", row_id=STUDENT_ID).select(
        STUDENT_ID, "smallest"
    )
    roots = find_component_roots(edges).toDF(STUDENT_ID, "group_id")
    non_root_counts = roots.groupBy("group_id").count()
    members = (
        buyers.select(STUDENT_ID)
        .distinct()
        .join(roots, STUDENT_ID, "left")
        .withColumn("group_id", coalesce("group_id", STUDENT_ID))
    )
    group_join = SaltedJoin.fitted_to(roots, ["group_id"])
    return group_join.join(members, non_root_counts, row_id=STUDENT_ID).select(
        STUDENT_ID, "group_id", (zeroifnull("count") + 1).alias("group_size")
    )
