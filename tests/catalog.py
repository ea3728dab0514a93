"""Maps each query that has an SQL definition to the name of that definition."""

from coursemart.analytics import reports
from coursemart.plans import (
    auditing,
    backlog,
    cleaning,
    daily,
    lineage,
    loading,
    lookups,
    quarantine,
    reloading,
    repairs,
)
from coursemart.streaming import engagement, sales
from coursemart.streaming.incremental import incremental_load

_SELF_NAMED_QUERIES = (
    daily.daily_sales_etl,
    daily.extract_job,
    daily.sales_report,
    daily.run_metrics,
    daily.delivery_refusals,
    quarantine.etl_with_quarantine,
    quarantine.quarantined_sales,
    backlog.strict_daily_runs,
    reloading.reload_late_engagement,
    lineage.fact_row_lineage,
    loading.load_job,
    loading.database_load_job,
    loading.conform_report_rows,
    loading.upsert_change_log,
    loading.export_fact_sorted,
    cleaning.clean_transactions,
    cleaning.clean_engagement,
    cleaning.standardize_tax_ids,
    cleaning.standardize_postal_codes,
    cleaning.standardize_dates,
    cleaning.standardize_amounts,
    cleaning.invalid_sales,
    cleaning.delivery_gate,
    cleaning.current_sales,
    cleaning.engagement_discards,
    lookups.find_lookup_misses,
    lookups.resolve_postal_codes,
    lookups.resolve_holiday_years,
    lookups.refresh_postal_lookup,
    lookups.refresh_holiday_lookup,
    lookups.stale_postal_entries,
    repairs.backfill_fact_locations,
    auditing.recheck_holiday_flags,
    auditing.audit_job,
    auditing.list_duplicate_keys,
    auditing.list_unmasked_tax_ids,
    repairs.repair_tax_id_masks,
    repairs.redact_fact_free_text,
    repairs.repair_holiday_flags,
    auditing.tax_ids_in_free_text,
    auditing.profile_fact_columns,
    reports.reidentification_risk,
    reports.publish_anonymous_sales,
    reports.double_charge_suspects,
    reports.amount_outliers,
    reports.sale_version_history,
    reports.late_engagement_updates,
    reports.reconcile_feed_to_fact,
    reports.monthly_restatements,
    reports.linked_tax_id_groups,
    reports.monthly_course_revenue,
    reports.revenue_by_location,
    reports.holiday_sales_effect,
    reports.top_courses_by_state,
    reports.daily_revenue_trend,
    reports.course_engagement_summary,
    reports.engagement_join_coverage,
    reports.last_known_engagement,
    reports.student_lifetime_summary,
    reports.cohort_retention,
    reports.study_streaks,
    reports.next_course_paths,
)

QUERY_NAMES = {query: query.__name__ for query in _SELF_NAMED_QUERIES} | {
    incremental_load: "daily_sales_etl",
    engagement.stream_latest_engagement: "clean_engagement",
    engagement.stream_sales_engagement_join: "sales_with_engagement",
    sales.stream_daily_revenue: "daily_revenue",
    sales.stream_sale_changes: "sale_changes",
    sales.stream_feed_quality: "feed_quality",
}
