"""Silver layer: the eleven validation rules, quarantine and order date parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions.dates import date_parts
from lakeshore.functions.rules import not_null, one_of, positive, start_of_day_not_before
from lakeshore.operators.quality import quarantined_rows, rule_failure_counts, valid_rows
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse

CUSTOMER_RULES = [
    not_null("customer_id"),
    not_null("email"),
    # Exact, case- and space-sensitive statuses.
    one_of("customer_status", ["Active", "Inactive"], "status_active_or_inactive"),
]

PRODUCT_RULES = [
    not_null("product_id"),
    positive("unit_price", "unit_price_positive"),
    not_null("category"),
]

ORDER_RULES = [
    not_null("order_id"),
    not_null("customer_id"),
    not_null("product_id"),
    positive("quantity", "quantity_positive"),
    # The delivery DATE counts as midnight, so a same-day delivery passes only
    # for an order placed exactly at midnight.
    start_of_day_not_before("delivery_date", "order_date", "delivery_not_before_order"),
]

RULES = {"customers": CUSTOMER_RULES, "products": PRODUCT_RULES, "orders": ORDER_RULES}

ORDER_DATE_PARTS = ["order_date_only", "order_year", "order_month"]


def with_order_date_parts(orders: DataFrame) -> DataFrame:
    return orders.withColumns(date_parts("order_date", "order"))


def valid_customers(customers: DataFrame) -> DataFrame:
    return valid_rows(customers, CUSTOMER_RULES)


def quarantine_customers(customers: DataFrame) -> DataFrame:
    return quarantined_rows(customers, CUSTOMER_RULES)


def valid_products(products: DataFrame) -> DataFrame:
    return valid_rows(products, PRODUCT_RULES)


def quarantine_products(products: DataFrame) -> DataFrame:
    return quarantined_rows(products, PRODUCT_RULES)


def valid_orders(orders: DataFrame) -> DataFrame:
    """Valid orders with ``order_date_only``, ``order_year``, ``order_month``."""
    return with_order_date_parts(valid_rows(orders, ORDER_RULES))


def quarantine_orders(orders: DataFrame) -> DataFrame:
    """Distinct failing orders, raw columns only (tested before date parts exist)."""
    return quarantined_rows(orders, ORDER_RULES)


def quarantine_reasons(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Failed-row counts per (dataset, rule), one scan per dataset."""
    return (rule_failure_counts(customers, CUSTOMER_RULES, "customers")
            .unionByName(rule_failure_counts(products, PRODUCT_RULES, "products"))
            .unionByName(rule_failure_counts(orders, ORDER_RULES, "orders")))


# -- jobs ---------------------------------------------------------------------

def _store(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    lake.overwrite(layer, name, df)
    return lake.table(layer, name)


def valid_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite silver customers with the valid customer rows."""
    return _store(spark, "silver", "customers", valid_customers(Extracts(spark, source_dir).customers))


def quarantine_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite quarantine customers with the distinct failing rows."""
    return _store(spark, "quarantine", "customers",
                  quarantine_customers(Extracts(spark, source_dir).customers))


def valid_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver", "products", valid_products(Extracts(spark, source_dir).products))


def quarantine_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "quarantine", "products",
                  quarantine_products(Extracts(spark, source_dir).products))


def valid_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite silver orders (its version 0) with the valid orders."""
    from lakeshore.store.versioned import VersionedTable
    lake = Lakehouse.fresh(spark)
    table = VersionedTable(lake, "silver", "orders")
    table.write(valid_orders(Extracts(spark, source_dir).orders), "WRITE")
    return table.read()


def quarantine_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "quarantine", "orders", quarantine_orders(Extracts(spark, source_dir).orders))


def quarantine_reasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-rule failure counts over the raw extracts."""
    src = Extracts(spark, source_dir)
    return quarantine_reasons(src.customers, src.products, src.orders)


QUARANTINE_REASONS_SQL = """
SELECT 'customers' AS dataset, 'customer_id_not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS failed_rows FROM customers_raw
UNION ALL SELECT 'customers', 'email_not_null', count(*) FILTER (WHERE email IS NULL) FROM customers_raw
UNION ALL SELECT 'customers', 'status_active_or_inactive', count(*) FILTER (WHERE customer_status IS NULL OR customer_status NOT IN ('Active', 'Inactive')) FROM customers_raw
UNION ALL SELECT 'products', 'product_id_not_null', count(*) FILTER (WHERE product_id IS NULL) FROM products_raw
UNION ALL SELECT 'products', 'unit_price_positive', count(*) FILTER (WHERE unit_price IS NULL OR NOT unit_price > 0) FROM products_raw
UNION ALL SELECT 'products', 'category_not_null', count(*) FILTER (WHERE category IS NULL) FROM products_raw
UNION ALL SELECT 'orders', 'order_id_not_null', count(*) FILTER (WHERE order_id IS NULL) FROM orders_raw
UNION ALL SELECT 'orders', 'customer_id_not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM orders_raw
UNION ALL SELECT 'orders', 'product_id_not_null', count(*) FILTER (WHERE product_id IS NULL) FROM orders_raw
UNION ALL SELECT 'orders', 'quantity_positive', count(*) FILTER (WHERE quantity IS NULL OR NOT quantity > 0) FROM orders_raw
UNION ALL SELECT 'orders', 'delivery_not_before_order', count(*) FILTER (WHERE delivery_date IS NULL OR order_date IS NULL OR NOT CAST(delivery_date AS TIMESTAMP) >= order_date) FROM orders_raw
"""

VALID_CUSTOMERS_SQL = """
SELECT * FROM customers_raw
WHERE customer_id IS NOT NULL AND email IS NOT NULL AND customer_status IN ('Active', 'Inactive')
"""

QUARANTINE_CUSTOMERS_SQL = """
SELECT DISTINCT * FROM customers_raw
WHERE NOT coalesce(customer_id IS NOT NULL AND email IS NOT NULL AND customer_status IN ('Active', 'Inactive'), false)
"""

VALID_PRODUCTS_SQL = """
SELECT * FROM products_raw
WHERE product_id IS NOT NULL AND category IS NOT NULL AND unit_price > 0
"""

QUARANTINE_PRODUCTS_SQL = """
SELECT DISTINCT * FROM products_raw
WHERE NOT coalesce(product_id IS NOT NULL AND category IS NOT NULL AND unit_price > 0, false)
"""

VALID_ORDERS_SQL = """
SELECT *, CAST(order_date AS DATE) AS order_date_only,
       CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
FROM orders_raw
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0 AND CAST(delivery_date AS TIMESTAMP) >= order_date
"""

QUARANTINE_ORDERS_SQL = """
SELECT DISTINCT * FROM orders_raw
WHERE NOT coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0 AND CAST(delivery_date AS TIMESTAMP) >= order_date, false)
"""
