"""Tests that calibration scores each example once, so a task needs only one Python worker."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from coursemart.llm.calibration import fit_sigmoid
from tests.llm.corpus import table

EXAMPLES_SCHEMA = "score double, positive boolean"
EXAMPLES = [(i / 10, i % 7 + i < 12) for i in range(20)]


def test_each_example_is_scored_once(spark):
    scored_count = spark.sparkContext.accumulator(0)

    @arrow_udf("double")
    def counting_udf(scores: pa.Array) -> pa.Array:
        scored_count.add(len(scores))
        return scores

    examples = table(spark, EXAMPLES, EXAMPLES_SCHEMA)
    assert fit_sigmoid(examples.withColumn("score", counting_udf("score"))).slope < 0
    assert scored_count.value == len(EXAMPLES)


def test_ignores_examples_with_missing_score_or_label(spark):
    def fit(rows: list[tuple]):
        return fit_sigmoid(table(spark, rows, EXAMPLES_SCHEMA))

    incomplete = [
        (None, False),
        (float("nan"), False),
        (0.5, None),
        (float("inf"), None),
    ]
    assert fit(EXAMPLES + incomplete) == fit(EXAMPLES)
    assert fit([(0.5, True), *incomplete]) is None
