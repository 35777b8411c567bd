"""Bring the gold tables in line with changed silver orders by rebuilding only what the change touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import merge_upsert
from lakeshore.operators.versions import version_diff
from lakeshore.plans.changes import ORDER_CHANGES_CTE, ORDER_KEY, order_changes
from lakeshore.plans.gold import (VALID_ORDERS_CTE, build_gold, customer_summary, daily_sales, monthly_sales,
                                  product_summary)
from lakeshore.plans.silver import valid_customers, valid_orders, valid_products
from lakeshore.session import materialize
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import AuditLog, Lakehouse
from lakeshore.store.versioned import VersionedTable

#: The order columns that decide which rows of each gold table an order counts in.
GOLD_KEYS = {
    "daily_sales": ["order_date_only"],
    "monthly_sales": ["order_year", "order_month"],
    "customer_summary": ["customer_id"],
    "product_summary": ["product_id"],
}
#: The other order columns that the gold tables are computed from.
GOLD_VALUES = ["quantity", "total_amount"]


def refresh_gold(lake: Lakehouse, audit: AuditLog, orders: VersionedTable, since: int) -> DataFrame:
    """Rebuild the gold rows of the days, months, customers and products whose orders changed.

    ``since`` is the version of silver orders that gold was built from.  Touched rows are computed
    afresh from the latest version, not adjusted, so repeating a stopped run gives the same tables, and
    a run without changes leaves them as they are.  Returns each day's sales before and after.
    """
    current = orders.read()
    placed = list(dict.fromkeys(c for keys in GOLD_KEYS.values() for c in keys))
    # Only columns that gold is computed from are compared.
    read = list(dict.fromkeys([*orders.keys, *placed, *GOLD_VALUES]))
    old, new = orders.differing_rows(since)
    changed = materialize(version_diff(old.select(*read), new.select(*read), orders.keys)
                          .select(*placed).distinct())
    before = materialize(lake.table("gold", "daily_sales"))
    builds = {
        "daily_sales": daily_sales,
        "monthly_sales": monthly_sales,
        "customer_summary": lambda rows: customer_summary(rows, lake.table("silver", "customers")),
        "product_summary": lambda rows: product_summary(rows, lake.table("silver", "products")),
    }
    nothing_changed = changed.isEmpty()
    for name, keys in GOLD_KEYS.items():
        table = lake.table("gold", name)
        if nothing_changed:
            audit.record("Gold Refresh", name, table.count())
            continue
        touched = changed.select(*keys).distinct()
        fresh = builds[name](current.join(touched, keys, "left_semi"))
        refreshed = table.join(touched, keys, "left_anti").select(*table.columns).unionByName(fresh)
        # Stored first: a table cannot be replaced while it is read.
        audit.record("Gold Refresh", name, lake.overwrite("gold", name, materialize(refreshed)))
    return restated_days(before, lake.table("gold", "daily_sales"))


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue and orders of every day in either table; a day absent on one side has no revenue there."""
    sides = [table.select("order_date_only", F.col("daily_revenue").alias(f"revenue_{side}"),
                          F.col("total_orders").alias(f"orders_{side}"))
             for side, table in (("before", before), ("after", after))]
    return sides[0].join(sides[1], "order_date_only", "full").select(
        "order_date_only", "revenue_before", "revenue_after",
        F.coalesce("orders_before", F.lit(0)).alias("orders_before"),
        F.coalesce("orders_after", F.lit(0)).alias("orders_after"))


def refresh_gold_after_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver and gold, merge the order changes into silver, then refresh gold."""
    lake, src = Lakehouse.fresh(spark), Extracts(spark, source_dir)
    orders = VersionedTable(lake, "silver", "orders", keys=ORDER_KEY)
    built_from = orders.write(valid_orders(src.orders), "WRITE")
    lake.overwrite("silver", "customers", valid_customers(src.customers))
    lake.overwrite("silver", "products", valid_products(src.products))
    for name, table in build_gold(orders.read(), lake.table("silver", "customers"), lake.table("silver", "products")).items():
        lake.overwrite("gold", name, table)
    current = orders.read()
    changes = order_changes(src.order_updates, current.columns, per_batch=False)
    orders.write(merge_upsert(current, changes, ORDER_KEY), "MERGE")
    return refresh_gold(lake, AuditLog(lake), orders, since=built_from)


REFRESH_GOLD_AFTER_CHANGES_SQL = VALID_ORDERS_CTE + ORDER_CHANGES_CTE + """,
m AS (SELECT * FROM v WHERE order_id NOT IN (SELECT order_id FROM s2)
      UNION ALL SELECT s2.* FROM v JOIN s2 ON v.order_id = s2.order_id
      UNION ALL SELECT * FROM s2 WHERE order_id NOT IN (SELECT order_id FROM v)),
a AS (SELECT order_date_only, sum(total_amount) AS revenue, count(*) AS orders FROM m GROUP BY 1)
SELECT order_date_only, daily.daily_revenue AS revenue_before, a.revenue AS revenue_after,
       coalesce(daily.total_orders, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after
FROM daily FULL JOIN a USING (order_date_only)"""
