"""Report jobs that run the analyses on a directory of tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coursemart.analytics import (
    anomalies,
    anonymity,
    corrections,
    revenue,
    sketches,
    students,
)
from coursemart.operators.engagement import get_valid_observations
from coursemart.operators.history import build_version_history
from coursemart.plans.cleaning import clean_engagement, sale_records, read_current_sales
from coursemart.session import new_work_folder
from coursemart.sources.published import publish
from coursemart.sources.tables import read_feed, read_table

log = logging.getLogger(__name__)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fato_vendas")


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_observations(read_feed(spark, data_dir, "engagement_feed"))


def monthly_course_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's monthly sales and share of monthly revenue."""
    return revenue.aggregate_by_month_and_course(_read_facts(spark, data_dir))


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by district, city and state, with a grand total."""
    return revenue.aggregate_by_location(_read_facts(spark, data_dir))


def holiday_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily sales on holidays and non-holidays for each state."""
    holidays = read_table(spark, data_dir, "holiday_cache")
    return revenue.compute_holiday_effect(_read_facts(spark, data_dir), holidays)


def top_courses_by_state(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top courses by revenue for each state and year."""
    return revenue.rank_top_courses(_read_facts(spark, data_dir), top)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per state, with rolling 7-day and month-to-date totals."""
    return revenue.compute_daily_trend(_read_facts(spark, data_dir))


def course_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise buyer engagement and revenue from inactive buyers for each course."""
    return revenue.aggregate_engagement_by_course(_read_facts(spark, data_dir))


def engagement_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales-to-engagement join coverage by month, including malformed months."""
    return students.compute_join_coverage(
        read_current_sales(spark, data_dir), _read_observations(spark, data_dir)
    )


def last_known_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest engagement as of each sale's month, falling back to earlier months."""
    sales = read_current_sales(spark, data_dir)
    return students.join_latest_engagement(sales, _read_observations(spark, data_dir))


def student_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of lifetime purchase and engagement metrics per student."""
    return students.compute_lifetime_metrics(
        read_current_sales(spark, data_dir), clean_engagement(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute study retention for each monthly cohort of first-time buyers."""
    return students.compute_cohort_retention(
        read_current_sales(spark, data_dir), clean_engagement(spark, data_dir)
    )


def study_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's streaks of consecutive active months and the gaps between them."""
    return students.find_study_streaks(clean_engagement(spark, data_dir))


def next_course_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute course-to-course purchase transitions and the average time between purchases."""
    return students.compute_course_transitions(read_current_sales(spark, data_dir))


def sale_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the full history of each sale, including versions overwritten by upserts."""
    output_dir = work_dir or new_work_folder(spark, "history")
    return publish(
        build_version_history(sale_records(spark, data_dir)),
        f"{output_dir}/sale_versions",
    )


def late_engagement_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose engagement changed after they arrived; only these need reloading."""
    sales = read_current_sales(spark, data_dir)
    return corrections.find_stale_engagement(sales, _read_observations(spark, data_dir))


def reconcile_feed_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sales feed against the fact table by month."""
    return corrections.reconcile(
        read_current_sales(spark, data_dir), _read_facts(spark, data_dir)
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and corrected sales changed each month's totals after close."""
    return corrections.compute_restatements(sale_records(spark, data_dir))


def linked_tax_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax IDs linked by corrections to identify mistyped or shared IDs."""
    return corrections.group_linked_tax_ids(sale_records(spark, data_dir))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges with different sale IDs, which an upsert by ID cannot catch."""
    return anomalies.find_duplicate_charges(read_current_sales(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Find amounts far from the course median, such as those with a misparsed thousands separator."""
    return anomalies.find_amount_outliers(read_current_sales(spark, data_dir), factor)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure re-identification risk by counting students who share quasi-identifier values."""
    return anomalies.count_anonymity_groups(read_current_sales(spark, data_dir))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct buyers by month, year and ``all``."""
    output_dir = work_dir or new_work_folder(spark, "buyers")
    monthly_sketches = sketches.build_monthly_buyer_sketches(
        sale_records(spark, data_dir)
    )
    return sketches.estimate_buyers_per_period(
        publish(monthly_sketches, f"{output_dir}/buyer_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts by state and month."""
    return sketches.estimate_amount_quantiles(_read_facts(spark, data_dir))


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the sales feed, such as resellers and placeholder values."""
    return sketches.find_heavy_hitters(sale_records(spark, data_dir))


def publish_anonymous_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_students: int = 5,
) -> DataFrame:
    """Write and return sales totals in which every group has at least ``min_students``."""
    totals, suppressed_count = anonymity.generalize_small_groups(
        _read_facts(spark, data_dir), min_students
    )
    log.info(
        "%d sales are withheld, as even their month has too few students",
        suppressed_count,
    )
    return publish(
        totals, f"{work_dir or new_work_folder(spark, 'anonymous')}/anonymous_sales"
    )
