"""Streaming jobs that maintain the latest engagement and its join with sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from coursemart.functions.identifiers import mask_standard_tax_id
from coursemart.operators.engagement import get_latest_engagement
from coursemart.operators.enrichment import add_engagement
from coursemart.operators.joins import SaltedJoin
from coursemart.operators.sales import clean_sales
from coursemart.operators.versions import keep_latest, newer_than_stored
from coursemart.schemas import (
    AMOUNT,
    DOUBLE,
    ENGAGEMENT_FEED,
    LONG,
    SALE_KEY,
    SALES_FEED,
    STAGED_ENGAGEMENT,
    STUDENT_MONTH_KEY,
    STRING,
    build_schema,
)
from coursemart.session import checkpoint, run_in_parallel, new_work_folder
from coursemart.sources.keyed import KeyedTable
from coursemart.sources.tables import repartition_if_needed, stream_table
from coursemart.streaming.job import StreamJob

SALES_SCHEMA = build_schema(
    id_transacao=STRING,
    seq=LONG,
    cpf_padronizado=STRING,
    mes_referencia=STRING,
    valor=AMOUNT,
)
JOINED_SCHEMA = build_schema(
    id_transacao=STRING,
    cpf_aluno=STRING,
    mes_referencia=STRING,
    valor=AMOUNT,
    horas_assistidas=DOUBLE,
    percentual_conclusao=DOUBLE,
)


def _engagement_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/engagement", STAGED_ENGAGEMENT, STUDENT_MONTH_KEY
    )


def _upsert_newer(table: KeyedTable, latest_df: DataFrame, batch_id: int) -> DataFrame:
    """Upsert the rows of ``latest_df`` that are newer than the stored ones.

    Returns all keys in ``latest_df``, because a replayed batch's rows may already be stored.
    """
    latest_df = checkpoint(latest_df)
    table.upsert(
        newer_than_stored(latest_df, table.find(latest_df), table.keys), batch_id
    )
    return latest_df.select(*table.keys)


class LatestEngagement(StreamJob):
    """Maintains ``table`` with the latest engagement record by ``seq`` per student and month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = _engagement_table(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert_newer(
            self.table, get_latest_engagement(repartition_if_needed(batch_df)), batch_id
        )


def union_feeds(sales: DataFrame, engagement: DataFrame) -> DataFrame:
    """Union the two raw feeds so that one query reads both and is its tables' only writer."""
    return sales.select(struct("*").alias("sale")).unionByName(
        engagement.select(struct("*").alias("observation")), allowMissingColumns=True
    )


class SalesWithEngagement(StreamJob):
    """Maintains ``joined``: each current sale with its month's engagement. Reads `union_feeds`.

    A stream-stream join can neither update emitted rows nor wait indefinitely for a match. This job
    stores both sides and rejoins only the sales affected by a batch's changes to either side.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.joined = KeyedTable(spark, f"{folder}/joined", JOINED_SCHEMA, SALE_KEY)
        self._sales = KeyedTable(spark, f"{folder}/sales", SALES_SCHEMA, SALE_KEY)
        self._engagement = _engagement_table(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df, engagement_df = (
            repartition_if_needed(
                batch_df.where(col(side).isNotNull()).select(f"{side}.*")
            )
            for side in ("sale", "observation")
        )
        latest_sales_df = keep_latest(
            clean_sales(sales_df).select(*SALES_SCHEMA.names), SALE_KEY
        )
        sale_keys_df, engagement_keys_df = run_in_parallel(
            self.spark,
            lambda: _upsert_newer(self._sales, latest_sales_df, batch_id),
            lambda: _upsert_newer(
                self._engagement, get_latest_engagement(engagement_df), batch_id
            ),
        )
        candidates_df = self._sales.in_months_of(engagement_keys_df)
        salted_join = SaltedJoin.fitted_to(candidates_df, STUDENT_MONTH_KEY)
        matched_df = salted_join.join(candidates_df, engagement_keys_df, "left_semi")
        affected_df = checkpoint(
            self._sales.find(sale_keys_df.union(matched_df.select(*SALE_KEY)))
        )
        stored_engagement_df = self._engagement.find(affected_df)
        masked_tax_id = mask_standard_tax_id(col("cpf_padronizado"))
        self.joined.upsert(
            add_engagement(affected_df, stored_engagement_df).withColumn(
                "cpf_aluno", masked_tax_id
            ),
            batch_id,
        )


def stream_latest_engagement(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the engagement feed through `LatestEngagement`, and return its table."""
    job = LatestEngagement(
        spark, work_dir or new_work_folder(spark, "latest-engagement")
    )
    job.catch_up(stream_table(spark, data_dir, "engagement_feed", ENGAGEMENT_FEED))
    return job.table.read()


def stream_sales_engagement_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream both feeds through `SalesWithEngagement`, and return its joined table."""
    job = SalesWithEngagement(
        spark, work_dir or new_work_folder(spark, "sales-engagement")
    )
    job.catch_up(
        union_feeds(
            stream_table(spark, data_dir, "transaction_feed", SALES_FEED),
            stream_table(spark, data_dir, "engagement_feed", ENGAGEMENT_FEED),
        )
    )
    return job.joined.read()
