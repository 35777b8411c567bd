"""Month-by-month tables: training rows for customer models, and the departments' dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.plans.gold import VALID_ORDERS_CTE as _CTE
from lakeshore.plans.silver import valid_orders
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse


def customer_month_features(orders: DataFrame) -> DataFrame:
    """What was known of each customer at the start of each month, and the orders of the 90 days after it.

    An order is known once it was placed and exported.  Each order adds to the few months in which it is
    recent or still to come, and to the running totals from the month in which it becomes known, so the
    orders are shuffled once, as sums per customer and month.
    """
    placed = F.col("order_date_only")
    month = F.trunc(placed, "month")
    known_from = F.add_months(F.trunc(F.greatest("order_date", "extracted_at"), "month"), 1)

    def part(start, known, recent, coming):
        return F.struct(start.alias("snapshot_date"), known.alias("known"), recent.alias("recent"), coming.alias("coming"))

    yes, no = F.lit(True), F.lit(False)
    parts = [part(known_from, yes, no, no)]
    for ahead in (1, 2, 3, 4):
        start = F.add_months(month, ahead)
        parts.append(part(start, no, (start >= known_from) & (F.date_diff(start, placed) <= 90), no))
    for back in (0, 1, 2, 3):
        start = F.add_months(month, -back)
        parts.append(part(start, no, no, F.date_diff(placed, start) <= 89))
    used = F.filter(F.array(*parts), lambda p: p["known"] | p["recent"] | p["coming"])
    # An order without an export time is never known, but still one to come.
    rows = (orders.filter("extracted_at IS NOT NULL").select("customer_id", "total_amount", placed, F.inline(used))
            .unionByName(orders.filter("extracted_at IS NULL").select(
                "customer_id", "total_amount", placed, F.inline(F.filter(F.array(*parts[5:]), lambda p: p["coming"])))))

    def spend(which):
        return F.coalesce(F.sum(F.when(F.col(which), F.col("total_amount"))), F.lit(0.0))

    sums = rows.groupBy("customer_id", "snapshot_date").agg(
        F.count_if("known").alias("n"), spend("known").alias("spend"),
        F.max(F.when(F.col("known"), placed)).alias("last_order"),
        F.count_if("recent").alias("orders_90d"), spend("recent").alias("spend_90d"),
        F.count_if("coming").alias("coming"))
    last_day = orders.select(F.max("order_date_only")).scalar()
    months = Window.partitionBy("customer_id").orderBy("snapshot_date")  # at most one row per month
    running = (sums.filter(F.col("snapshot_date") <= last_day)
               .select("customer_id", "snapshot_date", "orders_90d", "spend_90d", "coming",
                       F.sum("n").over(months).alias("orders_total"), F.sum("spend").over(months).alias("spend_total"),
                       F.max("last_order").over(months).alias("last_order"),
                       F.lead("snapshot_date").over(months).alias("next_date"))
               .filter("orders_total > 0"))
    # Months in which nothing happened repeat the totals of the month before.
    until = F.coalesce(F.add_months("next_date", -1), F.trunc(last_day, "month"))
    filled = running.withColumn("month", F.explode(F.sequence("snapshot_date", until, F.expr("INTERVAL 1 MONTH"))))
    own = F.col("month") == F.col("snapshot_date")
    return filled.select(
        "customer_id", F.col("month").alias("snapshot_date"), "orders_total", "spend_total",
        F.when(own, F.col("orders_90d")).otherwise(0).alias("orders_90d"),
        F.when(own, F.col("spend_90d")).otherwise(0.0).alias("spend_90d"),
        F.date_diff("month", "last_order").alias("days_since_last_order"),
        F.when(F.date_add("month", 89) <= last_day, F.when(own, F.col("coming")).otherwise(0)).alias("orders_next_90d"))


#: Department and KPIs of the dashboard.
DASHBOARD = {
    "sales": ["revenue", "orders", "average_order_value"],
    "customers": ["active_customers", "new_customers"],
    "products": ["units_sold", "products_sold"],
    "delivery": ["average_delivery_days", "cancelled_share"],
}


def department_dashboard(orders: DataFrame) -> DataFrame:
    """Each department's KPIs per month of valid orders, with the value of the same month a year before."""
    month = ["order_year", "order_month"]
    rows = F.count(F.lit(1))
    totals = orders.groupBy(*month).agg(
        F.sum("total_amount").alias("revenue"), rows.alias("orders"),
        (F.sum("total_amount") / rows).alias("average_order_value"),
        F.sum("quantity").alias("units_sold"),
        F.avg(F.date_diff("delivery_date", "order_date_only")).alias("average_delivery_days"),
        (F.count_if(F.col("order_status") == "Cancelled") / rows).alias("cancelled_share"))
    seen = Window.partitionBy("customer_id").orderBy(*month)  # one row per customer and month
    customers = (orders.select("customer_id", *month).distinct().withColumn("nth", F.row_number().over(seen))
                 .groupBy(*month).agg(rows.alias("active_customers"), F.count_if(F.col("nth") == 1).alias("new_customers")))
    products = orders.select("product_id", *month).distinct().groupBy(*month).agg(rows.alias("products_sold"))
    kpis = F.array(*[F.struct(F.lit(department).alias("department"), F.lit(kpi).alias("kpi"),
                              F.col(kpi).cast("double").alias("value"))
                     for department, names in DASHBOARD.items() for kpi in names])
    year_before = Window.partitionBy("department", "kpi", "order_month").orderBy("order_year").rangeBetween(-1, -1)
    return (totals.join(customers, month).join(products, month).select(*month, F.inline(kpis))
            .select("department", "kpi", *month, "value", F.first("value").over(year_before).alias("previous_year_value")))


# -- jobs ---------------------------------------------------------------------------

def customer_month_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_month_features(valid_orders(Extracts(spark, source_dir).orders))


def department_dashboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the gold table department_dashboard."""
    lake = Lakehouse.fresh(spark)
    lake.overwrite("gold", "department_dashboard", department_dashboard(valid_orders(Extracts(spark, source_dir).orders)))
    return lake.table("gold", "department_dashboard")


CUSTOMER_MONTH_FEATURES_SQL = _CTE + """,
r AS (SELECT max(order_date_only) AS last_day FROM v),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date_only)), max(order_date_only),
                                         INTERVAL 1 MONTH)) AS DATE) AS snapshot_date FROM v),
k AS (SELECT customer_id, snapshot_date, count(*) AS orders_total, coalesce(sum(total_amount), 0) AS spend_total,
             count(*) FILTER (WHERE order_date_only >= snapshot_date - 90) AS orders_90d,
             coalesce(sum(total_amount) FILTER (WHERE order_date_only >= snapshot_date - 90), 0) AS spend_90d,
             CAST(snapshot_date - max(order_date_only) AS INT) AS days_since_last_order
      FROM v JOIN m ON order_date < snapshot_date AND extracted_at < snapshot_date GROUP BY 1, 2),
n AS (SELECT customer_id, snapshot_date, count(*) AS n
      FROM v JOIN m ON order_date_only BETWEEN snapshot_date AND snapshot_date + 89 GROUP BY 1, 2)
SELECT k.*, CASE WHEN snapshot_date + 89 <= last_day THEN coalesce(n, 0) END AS orders_next_90d
FROM k LEFT JOIN n USING (customer_id, snapshot_date), r"""

DEPARTMENT_DASHBOARD_SQL = _CTE + """,
f AS (SELECT customer_id, min(order_year * 12 + order_month) AS first_month FROM v GROUP BY 1),
a AS (SELECT order_year, order_month, sum(total_amount) AS revenue, count(*) AS orders,
             count(DISTINCT customer_id) AS active,
             count(DISTINCT customer_id) FILTER (WHERE first_month = order_year * 12 + order_month) AS new,
             sum(quantity) AS units, count(DISTINCT product_id) AS products,
             avg(delivery_date - order_date_only) AS days,
             count(*) FILTER (WHERE order_status = 'Cancelled') / count(*) AS cancelled
      FROM v JOIN f USING (customer_id) GROUP BY 1, 2),
k AS (SELECT 'sales' AS department, 'revenue' AS kpi, order_year, order_month, CAST(revenue AS DOUBLE) AS value FROM a
      UNION ALL SELECT 'sales', 'orders', order_year, order_month, orders FROM a
      UNION ALL SELECT 'sales', 'average_order_value', order_year, order_month, revenue / orders FROM a
      UNION ALL SELECT 'customers', 'active_customers', order_year, order_month, active FROM a
      UNION ALL SELECT 'customers', 'new_customers', order_year, order_month, new FROM a
      UNION ALL SELECT 'products', 'units_sold', order_year, order_month, units FROM a
      UNION ALL SELECT 'products', 'products_sold', order_year, order_month, products FROM a
      UNION ALL SELECT 'delivery', 'average_delivery_days', order_year, order_month, days FROM a
      UNION ALL SELECT 'delivery', 'cancelled_share', order_year, order_month, cancelled FROM a)
SELECT k.*, p.value AS previous_year_value
FROM k LEFT JOIN k p ON p.kpi = k.kpi AND p.order_month = k.order_month AND p.order_year = k.order_year - 1"""
