"""Check jobs with exact results against reference SQL on typical, edge-case and empty tables."""

import pytest

from tallycast.plans.houses import listings, pricing
from tallycast.plans.houses import sql as house_sql
from tallycast.plans.quality import profiles
from tallycast.plans.quality import sql as quality_sql
from tallycast.plans.retail import (
    dashboard,
    history,
    sales,
    segments,
    targets,
    unusual_weeks,
)
from tallycast.plans.retail import sql as retail_sql
from tallycast.plans.staff import exploration, ratings, records
from tallycast.plans.staff import sql as staff_sql
from tallycast.streaming import loads
from tallycast.streaming import sales as live_sales
from tallycast.streaming import sql as streaming_sql
from tests.helpers import assert_matches_sql

EXACT_JOBS = {
    profiles.table_shapes: quality_sql.TABLE_SHAPES,
    profiles.missing_value_profile: quality_sql.MISSING_VALUE_PROFILE,
    profiles.retail_column_summary: quality_sql.RETAIL_COLUMN_SUMMARY,
    profiles.sales_date_validation: quality_sql.SALES_DATE_VALIDATION,
    listings.house_cleaning: house_sql.HOUSE_CLEANING,
    listings.house_one_hot: house_sql.HOUSE_ONE_HOT,
    listings.house_correlations: house_sql.HOUSE_CORRELATIONS,
    listings.price_histogram: house_sql.PRICE_HISTOGRAM,
    pricing.appraisal_accuracy: house_sql.APPRAISAL_ACCURACY,
    exploration.employee_numeric_summary: staff_sql.EMPLOYEE_NUMERIC_SUMMARY,
    exploration.employee_value_counts: staff_sql.EMPLOYEE_VALUE_COUNTS,
    exploration.attrition_exploration: staff_sql.ATTRITION_EXPLORATION,
    exploration.attrition_crosstab: staff_sql.ATTRITION_CROSSTAB,
    exploration.attrition_income_tenure_summary: staff_sql.ATTRITION_INCOME_TENURE_SUMMARY,
    exploration.income_box_stats: staff_sql.INCOME_BOX_STATS,
    records.attrition_feature_matrix: staff_sql.ATTRITION_FEATURE_MATRIX,
    records.attrition_class_weights: staff_sql.ATTRITION_CLASS_WEIGHTS,
    ratings.risk_confusion_matrix: staff_sql.RISK_CONFUSION_MATRIX,
    ratings.risk_classification_report: staff_sql.RISK_CLASSIFICATION_REPORT,
    ratings.risk_roc_curve: staff_sql.RISK_ROC_CURVE,
    ratings.risk_rater_comparison: staff_sql.RISK_RATER_COMPARISON,
    sales.sales_calendar_enrichment: retail_sql.SALES_CALENDAR_ENRICHMENT,
    sales.sales_calendar_profile: retail_sql.SALES_CALENDAR_PROFILE,
    sales.category_revenue_ranking: retail_sql.CATEGORY_REVENUE_RANKING,
    sales.top_products: retail_sql.TOP_PRODUCTS,
    sales.region_growth_consistency: retail_sql.REGION_GROWTH_CONSISTENCY,
    sales.shipping_days_by_region: retail_sql.SHIPPING_DAYS_BY_REGION,
    sales.seasonality_matrix: retail_sql.SEASONALITY_MATRIX,
    sales.store_kpi_cards: retail_sql.STORE_KPI_CARDS,
    history.store_weekly_sales: retail_sql.STORE_WEEKLY_SALES,
    history.product_monthly_sales: retail_sql.PRODUCT_MONTHLY_SALES,
    history.product_recent_sales: retail_sql.PRODUCT_RECENT_SALES,
    history.segment_monthly_series: retail_sql.SEGMENT_MONTHLY_SERIES,
    history.store_forecast_calendar: retail_sql.STORE_FORECAST_CALENDAR,
    history.product_lag_features: retail_sql.PRODUCT_LAG_FEATURES,
    history.store_seasonal_lag_features: retail_sql.STORE_SEASONAL_LAG_FEATURES,
    history.store_seasonal_decomposition: retail_sql.STORE_SEASONAL_DECOMPOSITION,
    unusual_weeks.store_zscore_anomalies: retail_sql.STORE_ZSCORE_ANOMALIES,
    segments.product_demand_features: retail_sql.PRODUCT_DEMAND_FEATURES,
    targets.plan_errors: retail_sql.PLAN_ERRORS,
    targets.plan_accuracy: retail_sql.PLAN_ACCURACY,
    targets.plan_table_by_category: retail_sql.PLAN_TABLE_BY_CATEGORY,
    targets.plan_growth_leaders: retail_sql.PLAN_GROWTH_LEADERS,
    dashboard.dashboard_overview: retail_sql.DASHBOARD_OVERVIEW,
    dashboard.dashboard_breakdown: retail_sql.DASHBOARD_BREAKDOWN,
    dashboard.dashboard_filter_options: retail_sql.DASHBOARD_FILTER_OPTIONS,
    live_sales.stream_weekly_sales: streaming_sql.STREAM_WEEKLY_SALES,
    live_sales.stream_weekly_alerts: streaming_sql.STREAM_WEEKLY_ALERTS,
    live_sales.stream_region_kpis: streaming_sql.STREAM_REGION_KPIS,
    loads.monthly_sales_incremental_merge: streaming_sql.MONTHLY_SALES_INCREMENTAL_MERGE,
    loads.plan_revisions_upsert: streaming_sql.PLAN_REVISIONS_UPSERT,
}


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), EXACT_JOBS[job], any_dir)
