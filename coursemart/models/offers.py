"""Course recommendations based on item-to-item purchase affinity.

A course's score for a student is the maximum, over the courses the student owns, of its affinity to
the owned course divided by the square root of that course's recency rank. Affinity measures how
often two courses were bought consecutively. Courses with no affinity rank last, by popularity.

There is no student-course cross join and no self-join of a student's courses. For a student who
owns k courses, the top n recommendations are within the first k + n entries of each ranked
transition list, so only those ranks are looked up, and the result is still exact.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from coursemart.models.scoring import new_model_folder, record_evaluation
from coursemart.operators.joins import SaltedJoin, broadcast_or_salted_join
from coursemart.operators.sequences import Sequences
from coursemart.plans.cleaning import read_current_sales
from coursemart.schemas import INT, STUDENT_ID, STRING, build_schema
from coursemart.session import run_in_parallel, materialize_as_parquet
from coursemart.sources.published import PublishedTable

OFFERS_SCHEMA = build_schema(cpf_padronizado=STRING, offer_rank=INT, curso=STRING)

# Smoothing term added to a course's transition count, so rare courses don't get inflated affinity.
PRIOR_TRANSITIONS = 20

_STUDENT_COURSE_KEY = [STUDENT_ID, "curso"]


class Recommender:
    """Recommends ``count`` courses per student from ``history`` (sales with a non-null course)."""

    def __init__(self, history: DataFrame, count: int = 5):
        self._count = count
        purchase_age = -unix_date(F.max("data_transacao"))
        owned_df = history.groupBy(*_STUDENT_COURSE_KEY).agg(purchase_age.alias("age"))
        self._owned = materialize_as_parquet(
            Sequences.of_stored(
                materialize_as_parquet(owned_df), [STUDENT_ID], ["age", "curso"]
            )
            .with_previous("after", ["curso"])
            .with_running_sum("recency", lit(1))
            .with_overall("owned", F.count("*"))
            .rows()
        )
        self._popular, self._related = run_in_parallel(
            history.sparkSession,
            lambda: materialize_as_parquet(self._rank_by_buyers()),
            lambda: materialize_as_parquet(self._rank_by_affinity()),
        )

    def offers(self) -> DataFrame:
        """Return the top courses each student does not own, with a 1-based ``offer_rank``."""
        anchors_df = self._owned.withColumnRenamed("curso", "anchor")
        list_sizes_df = self._related.groupBy("anchor").agg(
            F.max("place").alias("listed")
        )
        max_rank = least("listed", col("owned") + self._count)
        ranks_df = (
            broadcast_or_salted_join(
                anchors_df, list_sizes_df, ["anchor"], "inner", row_id=STUDENT_ID
            )
            .withColumn("place", explode(sequence(lit(1), max_rank)))
            .select(STUDENT_ID, "anchor", "recency", "place")
        )
        related_df = (
            broadcast_or_salted_join(
                ranks_df, self._related, ["anchor", "place"], "inner", row_id=STUDENT_ID
            )
            .withColumn("score", col("score") / sqrt("recency"))
            .drop("anchor", "recency")
        )
        return self._best(related_df.unionByName(self._popular_candidates()))

    def most_bought_offers(self) -> DataFrame:
        """Return the popularity baseline: the most-bought courses each student does not own."""
        return self._best(self._popular_candidates())

    def new_purchases(self, holdout_sales: DataFrame) -> DataFrame:
        """Return the holdout purchases in which a known student first buys a known course."""
        purchases_df = holdout_sales.select(*_STUDENT_COURSE_KEY).distinct()
        new_purchases_df = purchases_df.join(
            self._owned, _STUDENT_COURSE_KEY, "left_anti"
        )
        students_df = self._owned.where(col("recency") == 1).select(STUDENT_ID)
        student_join, course_join = SaltedJoin.fitted_to_each(
            holdout_sales, [STUDENT_ID], ["curso"]
        )
        matched_df = student_join.join(
            new_purchases_df, students_df, "left_semi", row_id="curso"
        )
        return course_join.join(
            matched_df, self._popular, "left_semi", row_id=STUDENT_ID
        )

    def _rank_by_buyers(self) -> DataFrame:
        courses_df = self._owned.groupBy("curso").agg((-F.count("*")).alias("fewer"))
        ranking = Sequences.of(
            courses_df.withColumn("list", lit(0)), ["list"], ["fewer", "curso"]
        )
        return ranking.with_running_sum("place", lit(1)).rows().select("place", "curso")

    def _rank_by_affinity(self) -> DataFrame:
        pair = (col("curso"), col("after.curso"))
        symmetric_pairs = (
            struct(a.alias("anchor"), b.alias("curso")) for a, b in (pair, pair[::-1])
        )
        transitions_df = (
            self._owned.where(col("after").isNotNull())
            .select(inline(array(*symmetric_pairs)))
            .groupBy("anchor", "curso")
            .agg(F.count("*").alias("moves"), (-F.count("*")).alias("fewer"))
        )
        ranking = (
            Sequences.of(transitions_df, ["anchor"], ["fewer", "curso"])
            .with_running_sum("place", lit(1))
            .with_overall("all_moves", F.sum("moves"))
        )
        affinity = col("moves") / (col("all_moves") + PRIOR_TRANSITIONS)
        return ranking.rows().select(
            "anchor", "place", "curso", affinity.alias("score")
        )

    def _places(self) -> DataFrame:
        """Return the popularity ranks to look up for each student.

        Each owned course generates one rank and the oldest generates the remainder, so a
        reseller's ranks are distributed across partitions as evenly as their courses.
        """
        recency = col("recency")
        extra_ranks = when(recency == col("owned"), self._count).otherwise(0)
        ranks = explode(sequence(recency, recency + extra_ranks)).alias("place")
        return self._owned.select(STUDENT_ID, ranks)

    def _popular_candidates(self) -> DataFrame:
        candidates_df = broadcast_or_salted_join(
            self._places(), self._popular, ["place"], "inner", row_id=STUDENT_ID
        )
        return candidates_df.withColumn("score", -col("place").cast("double"))

    def _best(self, candidates: DataFrame) -> DataFrame:
        # Exclude owned courses in the same aggregation, which is cheaper than an anti join.
        owned_df = self._owned.select(
            *_STUDENT_COURSE_KEY, lit(math.inf).alias("score")
        )
        score_window = Window.partitionBy(STUDENT_ID).orderBy(desc("score"), "curso")
        return (
            owned_df.union(candidates.select(*owned_df.columns))
            .groupBy(*_STUDENT_COURSE_KEY)
            .agg(F.max("score").alias("score"))
            .where(col("score") < math.inf)
            .withColumn("offer_rank", row_number().over(score_window))
            .where(col("offer_rank") <= self._count)
            .select(*OFFERS_SCHEMA.names)
        )


def recommend_courses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Write and return five offers per student, trained on the sales before ``cutoff``.

    Sales on or after ``cutoff`` are the holdout set. Hit counts for the model and the popularity
    baseline are saved alongside the table.
    """
    columns = (*_STUDENT_COURSE_KEY, "data_transacao")
    sales_df = materialize_as_parquet(
        read_current_sales(spark, data_dir).select(*columns).dropna(subset="curso")
    )
    is_history = col("data_transacao") < cutoff
    recommender = Recommender(sales_df.where(is_history))
    folder = new_model_folder(spark, "offers", work_dir)
    offers_table = PublishedTable(spark, f"{folder}/offers", OFFERS_SCHEMA)
    _, holdout_df = run_in_parallel(
        spark,
        lambda: offers_table.replace(recommender.offers()),
        lambda: materialize_as_parquet(
            recommender.new_purchases(sales_df.where(~is_history))
        ),
    )

    def count_students(df: DataFrame) -> int:
        return df.select(STUDENT_ID).distinct().count()

    tested_count, hits, baseline_hits = run_in_parallel(
        spark,
        lambda: count_students(holdout_df),
        lambda: count_students(
            holdout_df.join(offers_table.read(), _STUDENT_COURSE_KEY)
        ),
        lambda: count_students(
            holdout_df.join(recommender.most_bought_offers(), _STUDENT_COURSE_KEY)
        ),
    )
    metrics = {"tested": tested_count, "hits": hits, "most_bought_hits": baseline_hits}
    record_evaluation(spark, folder, metrics)
    return offers_table.read()
