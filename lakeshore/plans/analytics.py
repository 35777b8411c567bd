"""Customer, order-flow and calendar analytics on silver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import month_start, months_between_starts, week_start
from lakeshore.functions.numeric import round_money
from lakeshore.operators.asof import asof_lookup
from lakeshore.operators.changes import latest_per_key
from lakeshore.operators.history import validity_intervals
from lakeshore.operators.sketches import approx_distinct, approx_percentiles, heavy_hitters
from lakeshore.plans.gold import VALID_ORDERS_CTE as _CTE
from lakeshore.plans.gold import SilverInputs, daily_sales
from lakeshore.plans.silver import valid_orders
from lakeshore.session import materialize
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse

MONTH = ["order_year", "order_month"]
ORDER_STATUSES = ["Completed", "Pending", "Cancelled", "Shipped", "Returned"]


# -- customers ------------------------------------------------------------------

def customer_rfm(orders: DataFrame) -> DataFrame:
    """Recency (days to the latest order day overall), frequency and spend per customer.

    The per-customer table (far smaller than the orders) is computed once;
    the reference day, the greatest last-order day, is read from it rather
    than from a second scan of the orders.
    """
    per = materialize(orders.groupBy("customer_id").agg(
        F.max("order_date_only").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("_spend")))
    reference_day = per.select(F.max("last_order_date")).scalar()
    return per.select(
        "customer_id", "last_order_date",
        F.datediff(reference_day, F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency", round_money(F.col("_spend")).alias("monetary"))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Projected spend per customer over the next year.

    Average order value times orders per year, less the share of a year since the last order.  Order
    histories shorter than a year count as one.
    """
    per = materialize(orders.groupBy("customer_id").agg(
        F.min("order_date_only").alias("_first"), F.max("order_date_only").alias("_last"),
        F.count(F.lit(1)).alias("frequency"), F.sum("total_amount").alias("_spend")))
    reference_day = per.select(F.max("_last")).scalar()
    return (per.withColumn("recency_days", F.datediff(reference_day, "_last"))
            .withColumn("average_order_value", F.col("_spend") / F.col("frequency"))
            .withColumn("orders_per_year", F.col("frequency") * 365
                        / F.greatest(F.datediff(reference_day, "_first"), F.lit(365)))
            .select("customer_id", "recency_days", "frequency", "average_order_value", "orders_per_year",
                    (F.col("average_order_value") * F.col("orders_per_year")
                     * F.greatest(1 - F.col("recency_days") / 365, F.lit(0.0))).alias("projected_spend")))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Distinct active customers per (first-order month, months since).

    Orders are first folded to distinct (customer, month) pairs, at most one per
    calendar month per customer, so the per-customer window is short even for
    the busiest account.
    """
    active = orders.select("customer_id", month_start(F.col("order_date_only")).alias("month")).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(w))
    return (with_cohort.withColumn("months_since", months_between_starts(F.col("month"), F.col("cohort_month")))
            .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    days = orders.select("customer_id", "order_date_only").distinct()
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date_only").alias("first_order_date"),
        F.max("order_date_only").alias("last_order_date"))
    return (per.filter(F.col("order_days") >= 2)
            .withColumn("avg_days_between",
                        F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1)))


def distinct_customers_per_month(orders: DataFrame) -> DataFrame:
    pairs = orders.groupBy(*MONTH, "customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (pairs.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_rows").alias("_rows"))
            .select(*MONTH, "active_customers",
                    (F.col("_rows") / F.col("active_customers")).alias("orders_per_customer")))


def approx_distinct_customers_per_month(orders: DataFrame) -> DataFrame:
    return approx_distinct(orders, MONTH, "customer_id", "approx_customers")


def approx_amount_percentiles_by_month(orders: DataFrame) -> DataFrame:
    return approx_percentiles(orders, MONTH, "total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_heavy_hitter_customers(orders: DataFrame) -> DataFrame:
    return heavy_hitters(orders, "customer_id", 0.01, "est_orders", candidate_share=0.009)


# -- order flow ------------------------------------------------------------------

def delivery_lead_time_by_month(orders: DataFrame) -> DataFrame:
    lead = F.datediff("delivery_date", "order_date_only")
    return (orders.withColumn("_lead", lead).groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("_lead").alias("avg_lead_days"),
        F.max("_lead").cast("int").alias("max_lead_days"),
        F.count_if(F.col("_lead") == 0).alias("same_day_orders")))


def late_arrivals_by_extract(raw_orders: DataFrame) -> DataFrame:
    lag = F.datediff(F.to_date("extracted_at"), F.to_date("order_date"))
    return (raw_orders.withColumn("_lag", lag).groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_lag") > 1).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days")))


def landing_file_profile(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"))


def status_mix_by_month(orders: DataFrame) -> DataFrame:
    s = F.col("order_status")
    counts = [F.count_if(s == v).alias(v.lower()) for v in ORDER_STATUSES]
    return orders.groupBy(*MONTH).agg(
        *counts,
        F.count_if(s.isNotNull() & ~s.isin(*ORDER_STATUSES)).alias("other_status"),
        F.count_if(s.isNull()).alias("null_status"))


def duplicate_orders_report(raw_orders: DataFrame) -> DataFrame:
    """Order ids on several rows, with their distinct row versions.

    Whole rows are folded first (NULL equals NULL in grouping), so each id's
    second aggregation sees one row per distinct version.
    """
    versions = (raw_orders.filter(F.col("order_id").isNotNull())
                .groupBy(*raw_orders.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("order_id").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"))
        .filter(F.col("row_count") > 1))


def orders_latest_version(raw_orders: DataFrame) -> DataFrame:
    """The most recently extracted row per order id."""
    return latest_per_key(raw_orders.filter(F.col("order_id").isNotNull()), ["order_id"],
                          ["extracted_at", "total_amount", "order_status"])


def customers_current(raw_customers: DataFrame) -> DataFrame:
    """Type-1 customer master: the latest version per customer id."""
    return latest_per_key(raw_customers.filter(F.col("customer_id").isNotNull()), ["customer_id"],
                          ["updated_at", "customer_status", "email"])


def customers_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 customer history with validity intervals."""
    return validity_intervals(raw_customers, "customer_id", "updated_at")


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid orders whose customer or product has no valid row.

    The lookups are semi-join flags against distinct id lists; adaptive
    execution broadcasts an id list when it measures small and otherwise splits
    a hot order key across tasks.
    """
    cust = customers.select("customer_id").distinct().withColumn("_has_c", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_has_p", F.lit(True))
    flagged = (orders.select("order_id", "customer_id", "product_id", "total_amount")
               .join(cust, "customer_id", "left").join(prod, "product_id", "left"))
    return (flagged.select(
        "order_id", "customer_id", "product_id", "total_amount",
        F.col("_has_c").isNull().alias("missing_customer"),
        F.col("_has_p").isNull().alias("missing_product"))
        .filter(F.col("missing_customer") | F.col("missing_product")))


def order_price_asof(orders: DataFrame, price_changes: DataFrame) -> DataFrame:
    ev = orders.select("order_id", "product_id", "order_date", "quantity", "total_amount")
    return asof_lookup(ev, "product_id", "order_date", price_changes, "product_id", "effective_from",
                       "unit_price", "list_price")


# -- calendar -----------------------------------------------------------------------

def weekly_sales(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(week_start(F.col("order_date_only")).alias("week_start"))
            .agg(F.sum("total_amount").alias("weekly_revenue"), F.count(F.lit(1)).alias("total_orders")))


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Calendar seven-day sums per sales day.

    The window runs over daily rows, one per calendar day, so its single
    partition is bounded by the calendar, not by the order volume.
    """
    day_no = F.datediff(F.col("order_date_only"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return (daily.withColumn("_day", day_no).select(
        "order_date_only",
        F.sum("daily_revenue").over(w).alias("revenue_7d"),
        F.sum("total_orders").over(w).cast("bigint").alias("orders_7d")))


def daily_sales_filled(daily: DataFrame) -> DataFrame:
    """Every calendar day between the first and last sales day, zeros where none.

    The daily table (one row per sales day) is read twice, for its bounds and
    for the join, so it is computed once.
    """
    daily = materialize(daily)
    bounds = daily.agg(F.min("order_date_only").alias("lo"), F.max("order_date_only").alias("hi"))
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("order_date_only"))
    return (calendar.join(daily, "order_date_only", "left").select(
        "order_date_only",
        F.when(F.col("total_orders").isNull(), F.lit(0.0)).otherwise(F.col("daily_revenue")).alias("daily_revenue"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders")))


def sales_rollup_category_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and joined-row counts by (year, month, category) with rollup subtotals.

    Orders are pre-aggregated per (product, month) and products per (product,
    category) with their row multiplicity before the join, so the rollup reads
    one row per product-month instead of one per order.
    """
    per = orders.groupBy("product_id", *MONTH).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s"))
    cats = products.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_copies"))
    joined = per.join(cats, "product_id")
    rolled = joined.rollup(*MONTH, "category").agg(
        F.sum(F.col("_s") * F.col("_copies")).alias("revenue"),
        F.sum(F.col("_n") * F.col("_copies")).cast("bigint").alias("total_orders"),
        (F.grouping("order_year") + F.grouping("order_month") + F.grouping("category")).cast("int").alias("grouping_level"))
    return rolled.select(*MONTH, "category", "grouping_level", "revenue", "total_orders")


def gold_silver_reconciliation(daily: DataFrame, orders: DataFrame) -> DataFrame:
    """Totals of the stored gold table against silver orders; each side is read once."""
    def totals(df: DataFrame, revenue: str, count, value: str) -> DataFrame:
        return (df.agg(F.sum(revenue).alias("revenue"), count.cast("double").alias("orders"))
                .unpivot([], ["revenue", "orders"], "metric", value))
    both = (totals(daily, "daily_revenue", F.sum("total_orders"), "gold_value")
            .join(totals(orders, "total_amount", F.count(F.lit(1)), "silver_value"), "metric"))
    a, b = F.col("gold_value"), F.col("silver_value")
    matches = F.when(a.isNull() & b.isNull(), True).otherwise(
        F.coalesce(F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)), F.lit(False)))
    return both.select("metric", "gold_value", "silver_value", matches.alias("matches"))


# -- jobs ---------------------------------------------------------------------------

def _orders(spark, source_dir):
    return valid_orders(Extracts(spark, source_dir).orders)


def customer_rfm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm(_orders(spark, source_dir))


def customer_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_lifetime_value(valid_orders(Extracts(spark, source_dir).orders))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(_orders(spark, source_dir))


def repeat_purchase_intervals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_intervals(_orders(spark, source_dir))


def distinct_customers_per_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_customers_per_month(_orders(spark, source_dir))


def approx_distinct_customers_per_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_per_month(_orders(spark, source_dir))


def approx_amount_percentiles_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_amount_percentiles_by_month(_orders(spark, source_dir))


def approx_heavy_hitter_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_heavy_hitter_customers(_orders(spark, source_dir))


def delivery_lead_time_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_lead_time_by_month(_orders(spark, source_dir))


def late_arrivals_by_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals_by_extract(Extracts(spark, source_dir).orders)


def landing_file_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_file_profile(Extracts(spark, source_dir).orders)


def status_mix_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_mix_by_month(_orders(spark, source_dir))


def duplicate_orders_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_orders_report(Extracts(spark, source_dir).orders)


def orders_latest_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_latest_version(Extracts(spark, source_dir).orders)


def customers_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_current(Extracts(spark, source_dir).customers)


def customers_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_history(Extracts(spark, source_dir).customers)


def orphan_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverInputs(spark, source_dir)
    return orphan_orders(s.orders, s.customers, s.products)


def order_price_asof_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return order_price_asof(valid_orders(src.orders), src.price_changes)


def weekly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_sales(_orders(spark, source_dir))


def rolling_7day_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_revenue(daily_sales(_orders(spark, source_dir)))


def daily_sales_filled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales_filled(daily_sales(_orders(spark, source_dir)))


def sales_rollup_category_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverInputs(spark, source_dir)
    return sales_rollup_category_month(s.orders, s.products)


def gold_silver_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = _orders(spark, source_dir)
    lake = Lakehouse.fresh(spark)
    lake.overwrite("gold", "daily_sales", daily_sales(orders))
    return gold_silver_reconciliation(lake.table("gold", "daily_sales"), orders)


# DuckDB statements of the same results, over views named like the extracts.
CUSTOMER_RFM_SQL = _CTE + """
SELECT customer_id, max(order_date_only) AS last_order_date,
  CAST(date_diff('day', max(order_date_only), (SELECT max(order_date_only) FROM v)) AS INTEGER) AS recency_days,
  count(*) AS frequency, round(sum(total_amount), 2) AS monetary
FROM v GROUP BY 1"""

CUSTOMER_LIFETIME_VALUE_SQL = _CTE + """,
r AS (SELECT max(order_date_only) AS day FROM v),
k AS (SELECT customer_id, CAST((SELECT day FROM r) - max(order_date_only) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(total_amount) / count(*) AS average_order_value,
             count(*) * 365 / greatest((SELECT day FROM r) - min(order_date_only), 365) AS orders_per_year
      FROM v GROUP BY 1)
SELECT *, average_order_value * orders_per_year * greatest(1 - recency_days / 365, 0) AS projected_spend FROM k"""

CUSTOMER_COHORT_RETENTION_SQL = _CTE + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date_only) AS DATE) AS month FROM v),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1)
SELECT f.cohort_month,
  CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS months_since,
  count(*) AS active_customers
FROM a JOIN f USING (customer_id) GROUP BY 1, 2"""

REPEAT_PURCHASE_INTERVALS_SQL = _CTE + """
SELECT customer_id, count(DISTINCT order_date_only) AS order_days,
  min(order_date_only) AS first_order_date, max(order_date_only) AS last_order_date,
  date_diff('day', min(order_date_only), max(order_date_only)) / (count(DISTINCT order_date_only) - 1) AS avg_days_between
FROM v GROUP BY 1 HAVING count(DISTINCT order_date_only) >= 2"""

DISTINCT_CUSTOMERS_PER_MONTH_SQL = _CTE + """
SELECT order_year, order_month, count(DISTINCT customer_id) AS active_customers,
  count(*) / count(DISTINCT customer_id) AS orders_per_customer
FROM v GROUP BY 1, 2"""

DELIVERY_LEAD_TIME_BY_MONTH_SQL = _CTE + """
SELECT order_year, order_month, count(*) AS delivered_orders,
  avg(date_diff('day', order_date_only, delivery_date)) AS avg_lead_days,
  CAST(max(date_diff('day', order_date_only, delivery_date)) AS INTEGER) AS max_lead_days,
  count(*) FILTER (WHERE date_diff('day', order_date_only, delivery_date) = 0) AS same_day_orders
FROM v GROUP BY 1, 2"""

LATE_ARRIVALS_BY_EXTRACT_SQL = """
SELECT extract_file, count(*) AS row_count,
  count(*) FILTER (WHERE date_diff('day', CAST(order_date AS DATE), CAST(extracted_at AS DATE)) > 1) AS late_rows,
  CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(extracted_at AS DATE))) AS INTEGER) AS max_lag_days
FROM orders_raw GROUP BY 1"""

LANDING_FILE_PROFILE_SQL = """
SELECT extract_file, count(*) AS row_count, min(extracted_at) AS first_extracted_at,
  max(extracted_at) AS last_extracted_at, min(order_date) AS min_order_date, max(order_date) AS max_order_date,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids
FROM orders_raw GROUP BY 1"""

STATUS_MIX_BY_MONTH_SQL = _CTE + """
SELECT order_year, order_month,
  count(*) FILTER (WHERE order_status = 'Completed') AS completed,
  count(*) FILTER (WHERE order_status = 'Pending') AS pending,
  count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
  count(*) FILTER (WHERE order_status = 'Shipped') AS shipped,
  count(*) FILTER (WHERE order_status = 'Returned') AS returned,
  count(*) FILTER (WHERE order_status NOT IN ('Completed', 'Pending', 'Cancelled', 'Shipped', 'Returned')) AS other_status,
  count(*) FILTER (WHERE order_status IS NULL) AS null_status
FROM v GROUP BY 1, 2"""

DUPLICATE_ORDERS_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM orders_raw WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
  min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM d GROUP BY 1 HAVING sum(copies) > 1"""

ORDERS_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
    product_id DESC NULLS LAST, quantity DESC NULLS LAST, order_date DESC NULLS LAST,
    delivery_date DESC NULLS LAST, extract_file DESC NULLS LAST) AS rn
  FROM orders_raw WHERE order_id IS NOT NULL) WHERE rn = 1"""

CUSTOMERS_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
    customer_status DESC NULLS LAST, email DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM customers_raw WHERE customer_id IS NOT NULL) WHERE rn = 1"""

CUSTOMERS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM customers_raw WHERE customer_id IS NOT NULL),
s AS (SELECT DISTINCT customer_id, updated_at FROM d),
i AS (SELECT customer_id, updated_at,
        lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to FROM s)
SELECT d.*, d.updated_at AS valid_from, i.valid_to, i.valid_to IS NULL AS is_current
FROM d JOIN i ON d.customer_id = i.customer_id AND d.updated_at = i.updated_at"""

ORPHAN_ORDERS_SQL = _CTE + """
SELECT * FROM (
  SELECT order_id, customer_id, product_id, total_amount,
    NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = v.customer_id) AS missing_customer,
    NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = v.product_id) AS missing_product
  FROM v) WHERE missing_customer OR missing_product"""

ORDER_PRICE_ASOF_SQL = _CTE + """,
pc AS (SELECT product_id, effective_from, max(unit_price) AS price FROM price_changes
       WHERE unit_price IS NOT NULL GROUP BY 1, 2)
SELECT v.order_id, v.product_id, v.order_date, v.quantity, v.total_amount, pc.price AS list_price
FROM v ASOF LEFT JOIN pc ON v.product_id = pc.product_id AND v.order_date >= pc.effective_from"""

WEEKLY_SALES_SQL = _CTE + """
SELECT CAST(date_trunc('week', order_date_only) AS DATE) AS week_start,
  sum(total_amount) AS weekly_revenue, count(*) AS total_orders
FROM v GROUP BY 1"""

ROLLING_7DAY_REVENUE_SQL = _CTE + """
SELECT order_date_only,
  sum(daily_revenue) OVER w AS revenue_7d, CAST(sum(total_orders) OVER w AS BIGINT) AS orders_7d
FROM daily WINDOW w AS (ORDER BY order_date_only RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

DAILY_SALES_FILLED_SQL = _CTE + """,
cal AS (SELECT CAST(unnest(generate_series(min(order_date_only), max(order_date_only), INTERVAL 1 DAY)) AS DATE) AS day
        FROM daily)
SELECT cal.day AS order_date_only,
  CASE WHEN daily.total_orders IS NULL THEN 0.0 ELSE daily.daily_revenue END AS daily_revenue,
  CAST(coalesce(daily.total_orders, 0) AS BIGINT) AS total_orders
FROM cal LEFT JOIN daily ON daily.order_date_only = cal.day"""

SALES_ROLLUP_CATEGORY_MONTH_SQL = _CTE + """
SELECT order_year, order_month, category,
  CAST(grouping(order_year) + grouping(order_month) + grouping(category) AS INTEGER) AS grouping_level,
  sum(total_amount) AS revenue, count(*) AS total_orders
FROM v JOIN p ON v.product_id = p.product_id
GROUP BY ROLLUP (order_year, order_month, category)"""

GOLD_SILVER_RECONCILIATION_SQL = _CTE + """
SELECT 'revenue' AS metric, (SELECT sum(daily_revenue) FROM daily) AS gold_value,
  (SELECT sum(total_amount) FROM v) AS silver_value, true AS matches
UNION ALL
SELECT 'orders', CAST((SELECT sum(total_orders) FROM daily) AS DOUBLE), CAST((SELECT count(*) FROM v) AS DOUBLE), true"""
