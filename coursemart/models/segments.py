"""K-means segmentation of students by purchase and study behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from coursemart.analytics.reports import student_lifetime_summary
from coursemart.models.scoring import feature_vector, new_model_folder
from coursemart.schemas import STUDENT_ID
from coursemart.session import checkpoint, run_in_parallel
from coursemart.sources.records import JsonRecordStore

# Maps each feature to the lifetime metric that is log-transformed and standardized to produce it.
FEATURES = {"z_sales": "sale_count", "z_spent": "total_spent", "z_hours": "total_hours"}
# A single initialization often converges to a poor local optimum, so keep the best of several.
_SEEDS = (1, 2, 3)


def segment_students(
    lifetime_summary: DataFrame, segments: int, folder: str
) -> DataFrame:
    """Return each student's standardized `FEATURES` and assigned ``segment``.

    The scaling parameters and centroids, which are sufficient to assign a new student to a
    segment, are saved as ``segments.json`` in ``folder``.
    """
    log_features = {
        name: log1p(greatest(source, lit(0))) for name, source in FEATURES.items()
    }
    students_df = checkpoint(
        lifetime_summary.withColumns(log_features).select(STUDENT_ID, *FEATURES)
    )
    scaling = (
        students_df.agg(*map(_mean_and_stddev, FEATURES)).first().asDict(recursive=True)
    )
    scaled_df = students_df.withColumns(
        {name: _z_score(name, **scaling[name]) for name in FEATURES}
    )
    segmented_df, centroids = _cluster(scaled_df, segments)
    model = {"scaling": scaling, "centres": centroids}
    JsonRecordStore(scaled_df.sparkSession, folder).write("segments", model)
    return segmented_df


def _mean_and_stddev(name: str) -> Column:
    # Merging partial aggregates can give a constant column a standard deviation just above zero.
    stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
    return struct(avg(name).alias("mean"), stddev.alias("deviation")).alias(name)


def _z_score(name: str, mean: float | None, deviation: float | None) -> Column:
    return (col(name) - mean) / deviation if deviation else lit(0.0)


def _cluster(df: DataFrame, segments: int) -> tuple[DataFrame, list[list[float]]]:
    # Spark's k-means fails when there are fewer distinct points than clusters.
    num_clusters = df.select(*FEATURES).distinct().limit(segments).count()
    if num_clusters < 2:
        return df.withColumn("segment", lit(0)), [[0.0] * len(FEATURES)]
    vectors_df = df.select("*", feature_vector(map(col, FEATURES)))
    kmeans = KMeans(k=num_clusters, maxIter=50, tol=0.01, predictionCol="segment")
    fit_jobs = (partial(kmeans.copy().setSeed(seed).fit, vectors_df) for seed in _SEEDS)
    best_model = min(
        run_in_parallel(df.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    return best_model.transform(vectors_df).drop("features"), centroids


def student_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Run `segment_students` on the lifetime summary of all students."""
    folder = new_model_folder(spark, "segments", work_dir)
    return segment_students(student_lifetime_summary(spark, data_dir), segments, folder)
