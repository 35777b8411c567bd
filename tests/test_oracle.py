"""Each job against a DuckDB statement of the same result, on two extract folders.

sf0.001 is a small clean-ish sample; odd holds NULLs, repeated rows and
repeated keys in every table.
"""

import os

import pytest

from lakeshore.plans import (analytics, changes, cleaning, gold, merchandising, monthly, order_flow, pipeline, refresh, replay,
                             reports, silver)
from tests.oracle import assert_same_rows

CASES = [
    (silver.valid_customers_job, silver.VALID_CUSTOMERS_SQL),
    (silver.quarantine_customers_job, silver.QUARANTINE_CUSTOMERS_SQL),
    (silver.valid_products_job, silver.VALID_PRODUCTS_SQL),
    (silver.quarantine_products_job, silver.QUARANTINE_PRODUCTS_SQL),
    (silver.valid_orders_job, silver.VALID_ORDERS_SQL),
    (silver.quarantine_orders_job, silver.QUARANTINE_ORDERS_SQL),
    (silver.quarantine_reasons_job, silver.QUARANTINE_REASONS_SQL),
    (gold.daily_sales_job, gold.DAILY_SALES_SQL),
    (gold.monthly_sales_job, gold.MONTHLY_SALES_SQL),
    (gold.customer_summary_job, gold.CUSTOMER_SUMMARY_SQL),
    (gold.product_summary_job, gold.PRODUCT_SUMMARY_SQL),
    (gold.orders_enriched_job, gold.ORDERS_ENRICHED_SQL),
    (reports.sales_summary_view_job, reports.SALES_SUMMARY_VIEW_SQL),
    (reports.total_revenue_job, reports.TOTAL_REVENUE_SQL),
    (reports.total_orders_job, reports.TOTAL_ORDERS_SQL),
    (reports.average_order_value_job, reports.AVERAGE_ORDER_VALUE_SQL),
    (reports.top_sales_days_job, reports.TOP_SALES_DAYS_SQL),
    (reports.top_customers_by_spend_job, reports.TOP_CUSTOMERS_BY_SPEND_SQL),
    (reports.top_customers_by_orders_job, reports.TOP_CUSTOMERS_BY_ORDERS_SQL),
    (reports.average_customer_spend_job, reports.AVERAGE_CUSTOMER_SPEND_SQL),
    (reports.top_products_by_revenue_job, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.top_products_by_quantity_job, reports.TOP_PRODUCTS_BY_QUANTITY_SQL),
    (reports.revenue_by_category_job, reports.REVENUE_BY_CATEGORY_SQL),
    (reports.kpi_customer_count_job, reports.KPI_CUSTOMER_COUNT_SQL),
    (reports.kpi_product_count_job, reports.KPI_PRODUCT_COUNT_SQL),
    (reports.kpi_order_count_job, reports.KPI_ORDER_COUNT_SQL),
    (reports.kpi_revenue_job, reports.KPI_REVENUE_SQL),
    (reports.above_average_days_job, reports.ABOVE_AVERAGE_DAYS_SQL),
    (reports.product_revenue_rank_job, reports.PRODUCT_REVENUE_RANK_SQL),
    (reports.top_products_per_category_job, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (reports.running_monthly_revenue_job, reports.RUNNING_MONTHLY_REVENUE_SQL),
    (analytics.customer_rfm_job, analytics.CUSTOMER_RFM_SQL),
    (analytics.customer_cohort_retention_job, analytics.CUSTOMER_COHORT_RETENTION_SQL),
    (analytics.repeat_purchase_intervals_job, analytics.REPEAT_PURCHASE_INTERVALS_SQL),
    (analytics.distinct_customers_per_month_job, analytics.DISTINCT_CUSTOMERS_PER_MONTH_SQL),
    (analytics.delivery_lead_time_by_month_job, analytics.DELIVERY_LEAD_TIME_BY_MONTH_SQL),
    (analytics.late_arrivals_by_extract_job, analytics.LATE_ARRIVALS_BY_EXTRACT_SQL),
    (analytics.landing_file_profile_job, analytics.LANDING_FILE_PROFILE_SQL),
    (analytics.status_mix_by_month_job, analytics.STATUS_MIX_BY_MONTH_SQL),
    (analytics.duplicate_orders_report_job, analytics.DUPLICATE_ORDERS_REPORT_SQL),
    (analytics.orders_latest_version_job, analytics.ORDERS_LATEST_VERSION_SQL),
    (analytics.customers_current_job, analytics.CUSTOMERS_CURRENT_SQL),
    (analytics.customers_history_job, analytics.CUSTOMERS_HISTORY_SQL),
    (analytics.orphan_orders_job, analytics.ORPHAN_ORDERS_SQL),
    (analytics.order_price_asof_job, analytics.ORDER_PRICE_ASOF_SQL),
    (analytics.weekly_sales_job, analytics.WEEKLY_SALES_SQL),
    (analytics.rolling_7day_revenue_job, analytics.ROLLING_7DAY_REVENUE_SQL),
    (analytics.daily_sales_filled_job, analytics.DAILY_SALES_FILLED_SQL),
    (analytics.sales_rollup_category_month_job, analytics.SALES_ROLLUP_CATEGORY_MONTH_SQL),
    (analytics.gold_silver_reconciliation_job, analytics.GOLD_SILVER_RECONCILIATION_SQL),
    (changes.update_pending_to_completed_job, changes.UPDATE_PENDING_TO_COMPLETED_SQL),
    (changes.distinct_statuses_job, changes.DISTINCT_STATUSES_SQL),
    (changes.delete_cancelled_orders_job, changes.DELETE_CANCELLED_ORDERS_SQL),
    (changes.orders_by_status_job, changes.ORDERS_BY_STATUS_SQL),
    (changes.merge_order_upsert_job, changes.MERGE_ORDER_UPSERT_SQL),
    (changes.apply_order_change_batches_job, changes.APPLY_ORDER_CHANGE_BATCHES_SQL),
    (changes.rewrite_changed_partitions_job, changes.REWRITE_CHANGED_PARTITIONS_SQL),
    (changes.apply_price_changes_job, changes.APPLY_PRICE_CHANGES_SQL),
    (changes.add_discount_column_job, changes.ADD_DISCOUNT_COLUMN_SQL),
    (changes.read_version_zero_job, changes.READ_VERSION_ZERO_SQL),
    (changes.table_columns_job, changes.TABLE_COLUMNS_SQL),
    (replay.replay_quarantined_customers_job, replay.REPLAY_QUARANTINED_CUSTOMERS_SQL),
    (refresh.refresh_gold_after_changes_job, refresh.REFRESH_GOLD_AFTER_CHANGES_SQL),
    (changes.orders_version_diff_job, changes.ORDERS_VERSION_DIFF_SQL),
    (analytics.customer_lifetime_value_job, analytics.CUSTOMER_LIFETIME_VALUE_SQL),
    (merchandising.return_rate_by_product_job, merchandising.RETURN_RATE_BY_PRODUCT_SQL),
    (merchandising.stock_cover_job, merchandising.STOCK_COVER_SQL),
    (merchandising.price_change_impact_job, merchandising.PRICE_CHANGE_IMPACT_SQL),
    (merchandising.frequently_bought_together_job, merchandising.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (cleaning.clean_extract_values_job, cleaning.CLEAN_EXTRACT_VALUES_SQL),
    (order_flow.order_status_transitions_job, order_flow.ORDER_STATUS_TRANSITIONS_SQL),
    (monthly.customer_month_features_job, monthly.CUSTOMER_MONTH_FEATURES_SQL),
    (monthly.department_dashboard_job, monthly.DEPARTMENT_DASHBOARD_SQL),
    (pipeline.landing_manifest_job, pipeline.LANDING_MANIFEST_SQL),
    (pipeline.landing_profile_report_job, pipeline.LANDING_PROFILE_REPORT_SQL),
    (pipeline.validation_counts_job, pipeline.VALIDATION_COUNTS_SQL),
    (pipeline.data_profile_columns_job, pipeline.DATA_PROFILE_COLUMNS_SQL),
    (pipeline.layer_inventory_job, pipeline.LAYER_INVENTORY_SQL),
]

ORDERED = {reports.average_order_value_job, reports.running_monthly_revenue_job}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, path), sql, path, ordered=job in ORDERED)
