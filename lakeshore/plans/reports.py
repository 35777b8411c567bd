"""SQL-style reports on the gold tables: KPIs, top-k, trends and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.numeric import round_money
from lakeshore.operators.ranking import rank_desc, top_n_with_ties
from lakeshore.plans.gold import VALID_ORDERS_CTE as _CTE
from lakeshore.plans.gold import (SilverInputs, customer_summary, daily_sales, monthly_sales,
                                  product_summary)
from lakeshore.store.lakehouse import Lakehouse

TOP_K = 10


def total_revenue(daily: DataFrame) -> DataFrame:
    return daily.agg(round_money(F.sum("daily_revenue")).alias("total_revenue"))


def total_orders(daily: DataFrame) -> DataFrame:
    return daily.agg(F.sum("total_orders").cast("bigint").alias("total_orders"))


def monthly_trend(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy("order_year", "order_month")


def average_order_value(monthly: DataFrame) -> DataFrame:
    return (monthly.select("order_year", "order_month",
                           round_money(F.col("monthly_revenue") / F.col("total_orders")).alias("average_order_value"))
            .orderBy("order_year", "order_month"))


def top_k(df: DataFrame, by: str, tie_break: list[str], k: int = TOP_K) -> DataFrame:
    """The k rows with the greatest ``by``, NULL last, ties broken by key.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge, never a
    full sort.
    """
    return df.orderBy(F.desc_nulls_last(by), *tie_break).limit(k)


def top_sales_days(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(daily, "daily_revenue", ["order_date_only"], k)


def top_customers_by_spend(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(summary, "total_spent", ["customer_id", "first_name", "last_name"], k)


def top_customers_by_orders(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(summary, "total_orders", ["customer_id", "first_name", "last_name"], k)


def top_products_by_revenue(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(summary, "revenue", ["product_id", "product_name", "category"], k)


def top_products_by_quantity(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(summary, "quantity_sold", ["product_id", "product_name", "category"], k)


def average_customer_spend(summary: DataFrame) -> DataFrame:
    return summary.agg(round_money(F.avg("total_spent")).alias("average_customer_spend"))


def revenue_by_category(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("category").agg(round_money(F.sum("revenue")).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "category"))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def kpi_revenue(orders: DataFrame) -> DataFrame:
    return orders.agg(round_money(F.sum("total_amount")).alias("total_revenue"))


def above_average_days(daily: DataFrame) -> DataFrame:
    """Days strictly above the mean daily revenue (NULL days never qualify).

    The mean comes from a window over the whole daily table, one row per
    calendar day, so the orders behind it are aggregated once instead of once
    for the mean and again for the filter.
    """
    mean = F.avg("daily_revenue").over(Window.partitionBy())
    return (daily.withColumn("_mean", mean).filter(F.col("daily_revenue") > F.col("_mean"))
            .drop("_mean"))


def product_revenue_rank(summary: DataFrame) -> DataFrame:
    ranked = rank_desc(summary, "revenue", "revenue_rank")
    return ranked.select("product_name", "revenue", "revenue_rank")


def top_products_per_category(summary: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_with_ties(summary.filter(F.col("revenue").isNotNull()), "category", "revenue", n,
                             "category_rank", salt_key="product_id")
    return ranked.select("category", "product_id", "product_name", "revenue", "category_rank")


def running_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Cumulative revenue and change against the previous present month.

    The window spans the monthly table, one row per calendar month, so its
    single partition stays small whatever the order volume.
    """
    order = Window.orderBy("order_year", "order_month")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.select(
        "order_year", "order_month", "monthly_revenue",
        F.sum("monthly_revenue").over(running).alias("cumulative_revenue"),
        F.lag("monthly_revenue").over(order).alias("previous_revenue"))
        .withColumn("revenue_change", F.col("monthly_revenue") - F.col("previous_revenue"))
        .orderBy("order_year", "order_month"))


# -- jobs: every report builds its gold input from the extracts ----------------

def _daily_gold(spark, source_dir):
    return daily_sales(SilverInputs(spark, source_dir).orders)


def _monthly_gold(spark, source_dir):
    return monthly_sales(SilverInputs(spark, source_dir).orders)


def _customer_gold(spark, source_dir):
    s = SilverInputs(spark, source_dir)
    return customer_summary(s.orders, s.customers)


def _product_gold(spark, source_dir):
    s = SilverInputs(spark, source_dir)
    return product_summary(s.orders, s.products)


def total_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_revenue(_daily_gold(spark, source_dir))


def total_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_orders(_daily_gold(spark, source_dir))


def monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_trend(_monthly_gold(spark, source_dir))


def average_order_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_order_value(_monthly_gold(spark, source_dir))


def top_sales_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_sales_days(_daily_gold(spark, source_dir))


def top_customers_by_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_spend(_customer_gold(spark, source_dir))


def top_customers_by_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_orders(_customer_gold(spark, source_dir))


def average_customer_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_customer_spend(_customer_gold(spark, source_dir))


def top_products_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_revenue(_product_gold(spark, source_dir))


def top_products_by_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_quantity(_product_gold(spark, source_dir))


def revenue_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_category(_product_gold(spark, source_dir))


def kpi_customer_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_rows(SilverInputs(spark, source_dir).customers, "total_customers")


def kpi_product_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_rows(SilverInputs(spark, source_dir).products, "total_products")


def kpi_order_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_rows(SilverInputs(spark, source_dir).orders, "total_orders")


def kpi_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_revenue(SilverInputs(spark, source_dir).orders)


def above_average_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return above_average_days(_daily_gold(spark, source_dir))


def product_revenue_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_revenue_rank(_product_gold(spark, source_dir))


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_per_category(_product_gold(spark, source_dir))


def running_monthly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_monthly_revenue(_monthly_gold(spark, source_dir))


def sales_summary_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store gold daily_sales, publish the view vw_sales_summary on it, read the view."""
    lake = Lakehouse.fresh(spark)
    lake.overwrite("gold", "daily_sales", daily_sales(SilverInputs(spark, source_dir).orders))
    lake.create_view("gold", "vw_sales_summary", "SELECT * FROM {gold}.daily_sales")
    return lake.table("gold", "vw_sales_summary")


TOTAL_REVENUE_SQL = _CTE + "SELECT round(sum(daily_revenue), 2) AS total_revenue FROM daily"
TOTAL_ORDERS_SQL = _CTE + "SELECT CAST(sum(total_orders) AS BIGINT) AS total_orders FROM daily"
MONTHLY_TREND_SQL = _CTE + "SELECT * FROM monthly ORDER BY order_year, order_month"
AVERAGE_ORDER_VALUE_SQL = _CTE + """SELECT order_year, order_month,
  round(monthly_revenue / total_orders, 2) AS average_order_value FROM monthly ORDER BY 1, 2"""
TOP_SALES_DAYS_SQL = _CTE + "SELECT * FROM daily ORDER BY daily_revenue DESC NULLS LAST, order_date_only LIMIT 10"
TOP_CUSTOMERS_BY_SPEND_SQL = _CTE + "SELECT * FROM cs ORDER BY total_spent DESC NULLS LAST, customer_id, first_name, last_name LIMIT 10"
TOP_CUSTOMERS_BY_ORDERS_SQL = _CTE + "SELECT * FROM cs ORDER BY total_orders DESC, customer_id, first_name, last_name LIMIT 10"
AVERAGE_CUSTOMER_SPEND_SQL = _CTE + "SELECT round(avg(total_spent), 2) AS average_customer_spend FROM cs"
TOP_PRODUCTS_BY_REVENUE_SQL = _CTE + "SELECT * FROM ps ORDER BY revenue DESC NULLS LAST, product_id, product_name, category LIMIT 10"
TOP_PRODUCTS_BY_QUANTITY_SQL = _CTE + "SELECT * FROM ps ORDER BY quantity_sold DESC, product_id, product_name, category LIMIT 10"
REVENUE_BY_CATEGORY_SQL = _CTE + "SELECT category, round(sum(revenue), 2) AS revenue FROM ps GROUP BY 1 ORDER BY 2 DESC NULLS LAST"
KPI_CUSTOMER_COUNT_SQL = _CTE + "SELECT count(*) AS total_customers FROM c"
KPI_PRODUCT_COUNT_SQL = _CTE + "SELECT count(*) AS total_products FROM p"
KPI_ORDER_COUNT_SQL = _CTE + "SELECT count(*) AS total_orders FROM v"
KPI_REVENUE_SQL = _CTE + "SELECT round(sum(total_amount), 2) AS total_revenue FROM v"
ABOVE_AVERAGE_DAYS_SQL = _CTE + "SELECT * FROM daily WHERE daily_revenue > (SELECT avg(daily_revenue) FROM daily)"
PRODUCT_REVENUE_RANK_SQL = _CTE + """SELECT product_name, revenue,
  CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM ps"""
TOP_PRODUCTS_PER_CATEGORY_SQL = _CTE + """SELECT * FROM (
  SELECT category, product_id, product_name, revenue,
         CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank
  FROM ps WHERE revenue IS NOT NULL) WHERE category_rank <= 3"""
RUNNING_MONTHLY_REVENUE_SQL = _CTE + """SELECT order_year, order_month, monthly_revenue,
  sum(monthly_revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
  lag(monthly_revenue) OVER (ORDER BY order_year, order_month) AS previous_revenue,
  monthly_revenue - lag(monthly_revenue) OVER (ORDER BY order_year, order_month) AS revenue_change
FROM monthly ORDER BY 1, 2"""
SALES_SUMMARY_VIEW_SQL = _CTE + "SELECT * FROM daily"
