"""Gold layer: daily, monthly, customer and product summaries.

The summaries pre-aggregate orders per key before joining to the dimension, so
the join and its shuffle carry one row per key instead of one per order, and a
hot key (the guest-checkout account, the best-selling product) is folded by the
map-side partial aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.numeric import round_money
from lakeshore.plans.silver import valid_customers, valid_orders, valid_products
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse

GOLD_TABLES = ("daily_sales", "monthly_sales", "customer_summary", "product_summary")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Revenue (unrounded, NULLs skipped) and row count per order day."""
    return (orders.groupBy("order_date_only")
            .agg(F.sum("total_amount").alias("daily_revenue"),
                 F.count(F.lit(1)).alias("total_orders")))


def monthly_sales(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("order_year", "order_month")
            .agg(F.sum("total_amount").alias("monthly_revenue"),
                 F.count(F.lit(1)).alias("total_orders")))


def _join_preaggregated(fact_by_key: DataFrame, dim: DataFrame, key: str,
                        dim_cols: list[str]) -> DataFrame:
    """Join per-key fact totals to a dimension with repeated rows.

    An inner join of every order row with every dimension row of its key gives,
    per distinct (key, dim_cols), ``m`` copies of each order, where ``m`` counts
    the dimension rows with those values.  So the totals are the per-key totals
    times ``m``, computed here without materialising the copies.
    """
    dim_counts = dim.groupBy(key, *dim_cols).agg(F.count(F.lit(1)).alias("_copies"))
    return fact_by_key.join(dim_counts, key, "inner")


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = (orders.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s")))
    joined = _join_preaggregated(per_customer, customers, "customer_id", ["first_name", "last_name"])
    return joined.select(
        "customer_id", "first_name", "last_name",
        (F.col("_n") * F.col("_copies")).alias("total_orders"),
        round_money(F.col("_s") * F.col("_copies")).alias("total_spent"))


def product_summary(orders: DataFrame, products: DataFrame) -> DataFrame:
    per_product = (orders.groupBy("product_id")
                   .agg(F.sum("quantity").alias("_q"), F.sum("total_amount").alias("_s")))
    joined = _join_preaggregated(per_product, products, "product_id", ["product_name", "category"])
    return joined.select(
        "product_id", "product_name", "category",
        (F.col("_q") * F.col("_copies")).cast("bigint").alias("quantity_sold"),
        round_money(F.col("_s") * F.col("_copies")).alias("revenue"))


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner equi-join on customer_id, one copy of the key.

    Every order row pairs with every customer row of its id.  Lineage columns
    are dropped from the dimension so no column name repeats.
    """
    dim = customers.drop(*[c for c in customers.columns if c in orders.columns and c != "customer_id"])
    return orders.join(dim, "customer_id", "inner")


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join on product_id, one copy of the key, clashing columns dropped from products."""
    dim = products.drop(*[c for c in products.columns if c in orders.columns and c != "product_id"])
    return orders.join(dim, "product_id", "inner")


def build_gold(orders: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables from silver orders, customers and products."""
    return {
        "daily_sales": daily_sales(orders),
        "monthly_sales": monthly_sales(orders),
        "customer_summary": customer_summary(orders, customers),
        "product_summary": product_summary(orders, products),
    }


# -- jobs ---------------------------------------------------------------------

class SilverInputs:
    """Silver customers, products and orders derived from one extract folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        src = Extracts(spark, source_dir)
        self.orders = valid_orders(src.orders)
        self.customers = valid_customers(src.customers)
        self.products = valid_products(src.products)


def _gold_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    silver = SilverInputs(spark, source_dir)
    tables = {
        "daily_sales": lambda: daily_sales(silver.orders),
        "monthly_sales": lambda: monthly_sales(silver.orders),
        "customer_summary": lambda: customer_summary(silver.orders, silver.customers),
        "product_summary": lambda: product_summary(silver.orders, silver.products),
    }
    lake = Lakehouse.fresh(spark)
    lake.overwrite("gold", name, tables[name]())
    return lake.table("gold", name)


def orders_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders with their customer's and product's attributes (inner joins)."""
    silver = SilverInputs(spark, source_dir)
    enriched = orders_with_products(orders_with_customers(silver.orders, silver.customers), silver.products)
    return enriched.select(*silver.orders.columns, "first_name", "last_name", "customer_status",
                           "product_name", "category", "brand", "unit_price")


def daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite gold daily_sales."""
    return _gold_job(spark, source_dir, "daily_sales")


def monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "monthly_sales")


def customer_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "customer_summary")


def product_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "product_summary")


def gold_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A gold table computed from the extracts without storing it."""
    silver = SilverInputs(spark, source_dir)
    if name == "daily_sales":
        return daily_sales(silver.orders)
    if name == "monthly_sales":
        return monthly_sales(silver.orders)
    if name == "customer_summary":
        return customer_summary(silver.orders, silver.customers)
    if name == "product_summary":
        return product_summary(silver.orders, silver.products)
    raise KeyError(name)


# DuckDB statements of the same tables, over views named like the extracts.
VALID_ORDERS_CTE = """
WITH v AS (
  SELECT *, CAST(order_date AS DATE) AS order_date_only,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
  FROM orders_raw
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity > 0 AND CAST(delivery_date AS TIMESTAMP) >= order_date),
c AS (SELECT * FROM customers_raw
      WHERE customer_id IS NOT NULL AND email IS NOT NULL AND customer_status IN ('Active', 'Inactive')),
p AS (SELECT * FROM products_raw
      WHERE product_id IS NOT NULL AND category IS NOT NULL AND unit_price > 0),
daily AS (SELECT order_date_only, sum(total_amount) AS daily_revenue, count(*) AS total_orders
          FROM v GROUP BY 1),
monthly AS (SELECT order_year, order_month, sum(total_amount) AS monthly_revenue, count(*) AS total_orders
            FROM v GROUP BY 1, 2),
cs AS (SELECT v.customer_id, c.first_name, c.last_name, count(*) AS total_orders,
              round(sum(v.total_amount), 2) AS total_spent
       FROM v JOIN c ON v.customer_id = c.customer_id GROUP BY 1, 2, 3),
ps AS (SELECT v.product_id, p.product_name, p.category, sum(v.quantity) AS quantity_sold,
              round(sum(v.total_amount), 2) AS revenue
       FROM v JOIN p ON v.product_id = p.product_id GROUP BY 1, 2, 3)
"""

DAILY_SALES_SQL = VALID_ORDERS_CTE + "SELECT * FROM daily"
MONTHLY_SALES_SQL = VALID_ORDERS_CTE + "SELECT * FROM monthly"
CUSTOMER_SUMMARY_SQL = VALID_ORDERS_CTE + "SELECT * FROM cs"
PRODUCT_SUMMARY_SQL = VALID_ORDERS_CTE + "SELECT * FROM ps"

ORDERS_ENRICHED_SQL = VALID_ORDERS_CTE + """
SELECT v.*, c.first_name, c.last_name, c.customer_status, p.product_name, p.category, p.brand, p.unit_price
FROM v JOIN c ON v.customer_id = c.customer_id JOIN p ON v.product_id = p.product_id"""
