"""Approximate aggregates stay within their stated bounds."""

import math

from pyspark.sql import functions as F

from lakeshore.operators.sketches import approx_distinct
from lakeshore.plans import analytics
from lakeshore.plans.silver import valid_orders
from lakeshore.sources.extracts import Extracts


def test_approx_distinct_within_five_percent(spark, sf_mid):
    orders = valid_orders(Extracts(spark, sf_mid).orders)
    approx = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_customers_per_month(orders).collect()}
    exact = {(r[0], r[1]): r[2] for r in analytics.distinct_customers_per_month(orders).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 10 else abs(approx[k] - n) <= 0.05 * n


def test_percentiles_within_rank_error(spark, sf_mid):
    orders = valid_orders(Extracts(spark, sf_mid).orders)
    got = {(r[0], r[1]): r for r in analytics.approx_amount_percentiles_by_month(orders).collect()}
    amounts = orders.filter(F.col("total_amount").isNotNull()).select(
        "order_year", "order_month", "total_amount").toPandas()
    for (y, m), g in amounts.groupby(["order_year", "order_month"]):
        vals = sorted(g.total_amount)
        n = len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[(y, m)][name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_exact_set(spark, sf_mid):
    orders = valid_orders(Extracts(spark, sf_mid).orders)
    n = orders.count()
    counts = {r[0]: r[1] for r in orders.groupBy("customer_id").count().collect()}
    got = {r[0]: r[1] for r in analytics.approx_heavy_hitter_customers(orders).collect()}
    must = {c for c, k in counts.items() if k >= 0.01 * n}
    assert must <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)
    assert "C000000001" in got


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(180_000).selectExpr("id % 20000 AS g", "concat('C', id) AS c")
    assert approx_distinct(rows, ["g"], "c", "n").filter("n != 9").count() == 0
