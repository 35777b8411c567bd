"""Changes to silver orders and products, each stored as a new table version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.dates import date_parts
from lakeshore.operators.changes import (delete_where, latest_per_key, merge_upsert, update_all,
                                         update_where)
from lakeshore.operators.partitions import rewrite_partitions
from lakeshore.operators.profile import describe_columns
from lakeshore.operators.quality import valid_rows
from lakeshore.operators.versions import version_diff
from lakeshore.plans.gold import VALID_ORDERS_CTE as _CTE
from lakeshore.plans.silver import ORDER_RULES, valid_orders, valid_products
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse
from lakeshore.store.versioned import VersionedTable

ORDER_KEY = ["order_id"]


# -- transforms ----------------------------------------------------------------------

def complete_pending(orders: DataFrame) -> DataFrame:
    """Every order in status exactly 'Pending' becomes 'Completed'."""
    return update_where(orders, {"order_status": F.lit("Completed")}, F.col("order_status") == "Pending")


def delete_cancelled(orders: DataFrame) -> DataFrame:
    return delete_where(orders, F.col("order_status") == "Cancelled")


def orders_in_status(orders: DataFrame, status: str) -> DataFrame:
    return orders.filter(F.col("order_status") == status)


def distinct_statuses(orders: DataFrame) -> DataFrame:
    return orders.select("order_status").distinct()


def order_changes(updates: DataFrame, silver_columns: list[str], per_batch: bool) -> DataFrame:
    """Order change rows that pass the order rules, shaped like silver orders.

    One row per order id remains (per batch when ``per_batch``): the greatest
    by batch, then update time, amount and status.  Date parts are recomputed;
    extract lineage is NULL because the change did not come from an extract.
    """
    passing = valid_rows(updates, ORDER_RULES)
    keys = ["batch_id", "order_id"] if per_batch else ["order_id"]
    order = ["updated_at", "total_amount", "order_status"] if per_batch else \
        ["batch_id", "updated_at", "total_amount", "order_status"]
    one = latest_per_key(passing, keys, order)
    shaped = one.withColumns({
        "extract_file": F.lit(None).cast("string"),
        "extracted_at": F.lit(None).cast("timestamp_ntz"),
        **date_parts("order_date", "order"),
    })
    return shaped.select(*silver_columns, *(["batch_id"] if per_batch else []))


def latest_prices(products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Each product's unit price set to its latest known list price.

    The latest price is the non-NULL price at the greatest effective_from (the
    greatest price among ties); products without one keep their price.  The
    per-product latest prices are one row per product, joined back by key.
    """
    known = price_changes.filter(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull())
    latest = (known.groupBy("product_id")
              .agg(F.max(F.struct("effective_from", "unit_price")).alias("_p"))
              .select("product_id", F.col("_p.unit_price").alias("_latest")))
    joined = products.join(latest, "product_id", "left")
    return joined.select(*[F.coalesce("_latest", "unit_price").alias("unit_price") if c == "unit_price"
                           else F.col(c) for c in products.columns])


# -- jobs ---------------------------------------------------------------------------

def _silver_orders(spark: SparkSession, source_dir: str) -> tuple[VersionedTable, Extracts]:
    src = Extracts(spark, source_dir)
    table = VersionedTable(Lakehouse.fresh(spark), "silver", "orders", keys=ORDER_KEY)
    table.write(valid_orders(src.orders), "WRITE")
    return table, src


def update_pending_to_completed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = _silver_orders(spark, source_dir)
    table.write(complete_pending(table.read()), "UPDATE")
    return table.read()


def distinct_statuses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_statuses(update_pending_to_completed_job(spark, source_dir))


def delete_cancelled_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = _silver_orders(spark, source_dir)
    table.write(complete_pending(table.read()), "UPDATE")
    table.write(delete_cancelled(table.read()), "DELETE")
    return table.read()


def orders_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = _silver_orders(spark, source_dir)
    return orders_in_status(table.read(), "Cancelled")


def stage_order_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage five silver orders in the sandbox and raise their amount by 500.

    Five rows are picked by a top-5 on the order key (no full sort), stored,
    and the update reads the stored rows, so the result is stable.
    """
    table, _ = _silver_orders(spark, source_dir)
    lake = table.lake
    staged = table.read().orderBy("order_id", "extracted_at").limit(5)
    lake.overwrite("sandbox", "order_updates", staged)
    raised = update_all(lake.table("sandbox", "order_updates"),
                        {"total_amount": F.col("total_amount") + 500})
    # The same plan cannot overwrite the table it reads: stage, then swap.
    lake.overwrite("sandbox", "order_updates_staged", raised)
    lake.overwrite("sandbox", "order_updates", lake.table("sandbox", "order_updates_staged"))
    return lake.table("sandbox", "order_updates")


def merge_order_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table, src = _silver_orders(spark, source_dir)
    current = table.read()
    changes = order_changes(src.order_updates, current.columns, per_batch=False)
    table.write(merge_upsert(current, changes, ORDER_KEY), "MERGE")
    return table.read()


def apply_order_change_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each daily change batch in batch order, one version per batch.

    Batches already committed are skipped, so a stopped run resumes at the
    first batch not applied.
    """
    table, src = _silver_orders(spark, source_dir)
    changes = order_changes(src.order_updates, table.read().columns, per_batch=True)
    table.apply_change_sets(changes, "batch_id")
    return table.read()


def rewrite_changed_partitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders stored by (year, month); the upsert rewrites touched months only."""
    src = Extracts(spark, source_dir)
    lake = Lakehouse.fresh(spark)
    orders = valid_orders(src.orders)
    lake.overwrite("silver", "orders", orders, partition_by=["order_year", "order_month"])
    changes = order_changes(src.order_updates, orders.columns, per_batch=False)
    rewrite_partitions(lake, "silver", "orders", changes, ORDER_KEY, ["order_year", "order_month"])
    return lake.table("silver", "orders")


def apply_price_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    table = VersionedTable(Lakehouse.fresh(spark), "silver", "products")
    table.write(valid_products(src.products), "WRITE")
    table.write(latest_prices(table.read(), src.price_changes), "UPDATE")
    return table.read()


def add_discount_column_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = _silver_orders(spark, source_dir)
    table.add_columns([("discount", T.DoubleType())])
    return table.read()


def change_sequence(spark: SparkSession, source_dir: str) -> VersionedTable:
    """Write, update, delete, merge and add a column: versions 0 to 4 of silver orders."""
    table, src = _silver_orders(spark, source_dir)
    table.write(complete_pending(table.read()), "UPDATE")
    table.write(delete_cancelled(table.read()), "DELETE")
    current = table.read()
    changes = order_changes(src.order_updates, current.columns, per_batch=False)
    table.write(merge_upsert(current, changes, ORDER_KEY), "MERGE")
    table.add_columns([("discount", T.DoubleType())])
    return table


def table_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_sequence(spark, source_dir).history()


def read_version_zero_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_sequence(spark, source_dir).read(0)


def orders_version_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows that differ between the first version and the one after the merge."""
    table = change_sequence(spark, source_dir)
    return version_diff(table.read(0), table.read(3), ORDER_KEY)


def table_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_columns(add_discount_column_job(spark, source_dir))


def table_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table, _ = _silver_orders(spark, source_dir)
    return table.detail()


UPDATE_PENDING_TO_COMPLETED_SQL = _CTE + """
SELECT * REPLACE (CASE WHEN order_status = 'Pending' THEN 'Completed' ELSE order_status END AS order_status) FROM v"""

DISTINCT_STATUSES_SQL = _CTE + """
SELECT DISTINCT CASE WHEN order_status = 'Pending' THEN 'Completed' ELSE order_status END AS order_status FROM v"""

DELETE_CANCELLED_ORDERS_SQL = _CTE + """
SELECT * REPLACE (CASE WHEN order_status = 'Pending' THEN 'Completed' ELSE order_status END AS order_status)
FROM v WHERE order_status IS NULL OR order_status <> 'Cancelled'"""

ORDERS_BY_STATUS_SQL = _CTE + "SELECT * FROM v WHERE order_status = 'Cancelled'"

ORDER_CHANGES_CTE = """,
u AS (SELECT * FROM order_updates
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
        AND quantity > 0 AND CAST(delivery_date AS TIMESTAMP) >= order_date),
s AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, updated_at DESC NULLS LAST,
               total_amount DESC NULLS LAST, order_status DESC NULLS LAST) AS rn FROM u) WHERE rn = 1),
s2 AS (SELECT order_id, customer_id, product_id, quantity, order_date, delivery_date, total_amount, order_status,
              CAST(NULL AS VARCHAR) AS extract_file, CAST(NULL AS TIMESTAMP) AS extracted_at,
              CAST(order_date AS DATE) AS order_date_only, CAST(year(order_date) AS INTEGER) AS order_year,
              CAST(month(order_date) AS INTEGER) AS order_month FROM s)
"""

MERGE_ORDER_UPSERT_SQL = _CTE + ORDER_CHANGES_CTE + """
SELECT * FROM v WHERE order_id NOT IN (SELECT order_id FROM s2)
UNION ALL
SELECT s2.* FROM v JOIN s2 ON v.order_id = s2.order_id
UNION ALL
SELECT * FROM s2 WHERE order_id NOT IN (SELECT order_id FROM v)"""

APPLY_ORDER_CHANGE_BATCHES_SQL = MERGE_ORDER_UPSERT_SQL
REWRITE_CHANGED_PARTITIONS_SQL = MERGE_ORDER_UPSERT_SQL

APPLY_PRICE_CHANGES_SQL = _CTE + """,
lp AS (SELECT product_id, arg_max(unit_price, (effective_from, unit_price)) AS latest FROM price_changes
       WHERE unit_price IS NOT NULL AND product_id IS NOT NULL GROUP BY 1)
SELECT p.* REPLACE (coalesce(lp.latest, p.unit_price) AS unit_price) FROM p LEFT JOIN lp ON p.product_id = lp.product_id"""

ORDERS_VERSION_DIFF_SQL = _CTE + ORDER_CHANGES_CTE + """,
d AS (SELECT * REPLACE (CASE WHEN order_status = 'Pending' THEN 'Completed' ELSE order_status END AS order_status)
      FROM v WHERE order_status IS NULL OR order_status <> 'Cancelled'),
m AS (SELECT * FROM d WHERE order_id NOT IN (SELECT order_id FROM s2)
      UNION ALL SELECT s2.* FROM d JOIN s2 ON d.order_id = s2.order_id
      UNION ALL SELECT * FROM s2 WHERE order_id NOT IN (SELECT order_id FROM d)),
x AS (SELECT * EXCLUDE (side), sum(side) AS copies FROM (SELECT *, -1 AS side FROM v UNION ALL SELECT *, 1 FROM m)
      GROUP BY ALL HAVING sum(side) <> 0)
SELECT * EXCLUDE (copies),
       CASE WHEN copies > 0 AND order_id IN (SELECT order_id FROM v) THEN 'update_postimage'
            WHEN copies > 0 THEN 'insert'
            WHEN order_id IN (SELECT order_id FROM m) THEN 'update_preimage' ELSE 'delete' END AS change_type,
       CAST(abs(copies) AS BIGINT) AS copies
FROM x"""

ADD_DISCOUNT_COLUMN_SQL = _CTE + "SELECT *, CAST(NULL AS DOUBLE) AS discount FROM v"
READ_VERSION_ZERO_SQL = _CTE + "SELECT * FROM v"


def _table_columns_sql() -> str:
    from lakeshore.sources.extracts import ORDERS_SCHEMA
    cols = [(f.name, f.dataType.simpleString()) for f in ORDERS_SCHEMA.fields]
    cols += [("order_date_only", "date"), ("order_year", "int"), ("order_month", "int"), ("discount", "double")]
    parts = [f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, '{dtype}' AS data_type, "
             + ("count(*)" if name == "discount" else f"count(*) - count({name})") + " AS null_count FROM v"
             for i, (name, dtype) in enumerate(cols)]
    return _CTE + "\nUNION ALL ".join(parts)


#: Columns of silver orders after the discount column is added, generated from the schema.
TABLE_COLUMNS_SQL = _table_columns_sql()
