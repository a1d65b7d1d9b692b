"""Registry of jobs available to the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.ml.evaluation import error_measures, passes_gate
from forecourt.plans.curation import (
    cleaning,
    documents,
    load,
    marts,
    refresh,
    sharing,
    star,
    vehicles,
)
from forecourt.plans.generation import build, imitations, injection
from forecourt.plans.modeling import features, monitoring, training
from forecourt.plans.quality import (
    acceptance,
    checks,
    defects,
    mending,
    profiles,
    reconciliation,
    repairs,
)
from forecourt.plans.reports import alerts, customers, dealers, order_book, sales, stock
from forecourt.streaming import intake, kpis, replica, scoring

_ALL_JOBS = (
    cleaning.clean_service_orders,
    cleaning.deduplicate_sales,
    documents.sales_document_flat,
    documents.merge_document_changes,
    documents.document_item_history,
    load.warehouse_load,
    load.data_dictionary,
    marts.daily_kpis,
    marts.dealer_monthly_sales,
    marts.dealer_service_summary,
    marts.clustered_revenue_by_region,
    refresh.scheduled_refresh,
    load.catalog_audit_in_sql,
    star.publish_sales_star,
    sharing.governed_country_share,
    vehicles.vehicle_history,
    build.synthetic_warehouse_build,
    build.erp_curation_rehearsal,
    imitations.generate_dealers,
    imitations.generate_vehicle_sales,
    imitations.generate_service_orders,
    imitations.generate_inventory,
    imitations.generate_customers,
    imitations.generate_materials,
    imitations.generate_sales_documents,
    injection.inject_dealer_defects,
    injection.inject_sales_defects,
    injection.inject_service_defects,
    injection.inject_inventory_defects,
    features.dealer_daily_features,
    features.dealer_calendar_features,
    features.service_feature_table,
    features.service_train_test_split,
    monitoring.regression_metrics,
    monitoring.feature_drift,
    monitoring.model_error_by_month,
    monitoring.service_demand_forecast,
    monitoring.service_feature_importance,
    training.service_total_model,
    training.gated_model_release,
    training.release_service_model,
    training.compare_service_models,
    training.batch_score_service_orders,
    training.score_service_orders,
    acceptance.acceptance_suite,
    checks.table_presence_check,
    checks.consistency_report,
    checks.advanced_checks_report,
    checks.monthly_defect_trend,
    checks.table_freshness,
    checks.dealer_defect_rates,
    defects.service_total_mismatches,
    defects.scores_out_of_range,
    defects.dealer_location_defects,
    defects.duplicate_keys,
    defects.orphan_sales,
    defects.orphan_service_orders,
    defects.bad_price_sales,
    defects.negative_margin_sales,
    defects.obsolete_stock_recently_moved,
    defects.active_dealers_missing_region,
    defects.sale_price_outliers,
    profiles.service_order_profile,
    profiles.approx_warehouse_profile,
    profiles.service_cost_statistics,
    profiles.approx_sales_quantiles,
    profiles.approx_vehicles_serviced,
    reconciliation.reconcile_sales_to_mart,
    reconciliation.reconcile_headers_to_items,
    reconciliation.erp_broken_references,
    repairs.spelling_variants,
    repairs.erp_key_repairs,
    mending.repair_warehouse,
    alerts.low_score_alert,
    alerts.low_volume_brands,
    alerts.alert_board,
    customers.service_retention,
    customers.top_customers_by_sales_org,
    dealers.dealer_scorecard,
    dealers.export_dealer_report,
    sales.revenue_by_country,
    sales.revenue_by_country_in_sql,
    sales.revenue_by_region,
    sales.top_dealers,
    sales.market_share,
    sales.monthly_units_by_segment,
    sales.year_over_year_revenue,
    sales.calendar_revenue_growth,
    sales.recent_sales,
    sales.sales_metrics_by_grain,
    stock.stock_reorder_alerts,
    stock.stock_value_by_age,
    stock.month_end_stock,
    order_book.order_book_rollforward,
    intake.stream_sales_intake,
    kpis.stream_daily_sales_kpis,
    kpis.stream_daily_service_kpis,
    replica.stream_item_replica,
    scoring.stream_score_service_orders,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}

# Maps each validation job to the SQL predicate that matches failing rows in its result.
_FAILURE_CONDITIONS = {
    acceptance.acceptance_suite: "checks_passed < checks_run",
    checks.table_presence_check: "NOT passed",
    checks.consistency_report: "NOT passed",
    training.compare_service_models: "NOT passed",
    training.gated_model_release: "NOT passed",
    training.release_service_model: "NOT passed",
    build.erp_curation_rehearsal: "unresolved_rows > 0",
    reconciliation.reconcile_sales_to_mart: "NOT reconciled",
}
_JOBS_REQUIRING_ROWS = (marts.dealer_monthly_sales, marts.dealer_service_summary)


def succeeded(job: Callable[..., DataFrame], result: DataFrame) -> bool:
    """Return whether a scheduler should treat the run as successful, given the job's result."""
    if job in _FAILURE_CONDITIONS:
        return result.filter(_FAILURE_CONDITIONS[job]).isEmpty()
    if job is training.service_total_model:
        metrics_df = result.filter("is_test").agg(
            *error_measures("total_usd", "predicted_usd")
        )
        return passes_gate(metrics_df.first().r2)
    return job not in _JOBS_REQUIRING_ROWS or not result.isEmpty()
