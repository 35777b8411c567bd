"""Physical plan checks: pushdown, pruning, top-k, no Python in hot paths."""

import os
from lakeshore.plans import analytics, erasure, gold, reports
from lakeshore.plans.silver import valid_orders
from lakeshore.sources.extracts import Extracts


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rules_reach_the_parquet_scan(spark, sf_small):
    plan = _plan(valid_orders(Extracts(spark, sf_small).orders))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for rule in ("IsNotNull(order_id)", "IsNotNull(customer_id)", "IsNotNull(product_id)"):
        assert rule in pushed
    assert "GreaterThan(quantity,0)" in pushed


def test_daily_sales_reads_only_needed_columns(spark, sf_small):
    plan = _plan(gold.daily_sales(valid_orders(Extracts(spark, sf_small).orders)))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = scan.split("ReadSchema: struct<")[1]
    assert "extract_file" not in read and "order_status" not in read


def test_top_k_has_no_full_sort(spark, sf_small):
    silver = gold.SilverInputs(spark, sf_small)
    top = reports.top_customers_by_spend(gold.customer_summary(silver.orders, silver.customers))
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan


def test_summaries_aggregate_before_the_join(spark, sf_small):
    silver = gold.SilverInputs(spark, sf_small)
    plan = silver.orders._jdf.sparkSession().sessionState().executePlan(
        gold.customer_summary(silver.orders, silver.customers)._jdf.queryExecution().logical(),
        silver.orders._jdf.queryExecution().mode()).optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and plan.find("Aggregate", join_at) > join_at


def test_no_python_udfs_in_query_plans(spark, sf_small):
    for job in (analytics.customer_rfm_job, analytics.order_price_asof_job, reports.product_revenue_rank_job,
                analytics.sales_rollup_category_month_job, analytics.orders_latest_version_job):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_extract_folder_is_an_argument(sf_small):
    assert os.path.isdir(sf_small)


def test_price_intervals_are_not_broadcast(spark, sf_small):
    """They have a row per month, so they outgrow what a task can hold long before their estimate does."""
    plan = _plan(analytics.order_price_asof_job(spark, sf_small))
    assert "SortMergeJoin LeftOuter" in plan and "BroadcastHashJoin LeftOuter" not in plan


def test_erasing_few_customers_does_not_shuffle_orders(spark, monkeypatch):
    orders = spark.createDataFrame([("a",), ("b",), (None,)], "customer_id STRING")
    asked = spark.createDataFrame([("a",), ("a",), (None,)], "customer_id STRING")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the size of the requests were not known
    try:
        for most, broadcast in ((1, True), (0, False)):
            monkeypatch.setattr(erasure, "BROADCAST_IDS", most)
            erased = erasure.with_erased_ids(orders, erasure.requested_ids(asked))
            assert ("BroadcastHashJoin" in _plan(erased)) == broadcast
            assert sorted(str(r[0]) for r in erased.collect()) == ["ERASED", "None", "b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
