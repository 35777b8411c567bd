"""Erase customers who asked to be forgotten from every layer and stored version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.plans.pipeline import silver_orders_table
from lakeshore.session import path_exists
from lakeshore.store.lakehouse import Lakehouse

#: Stands in orders where the id of an erased customer was, so that sales totals stay as they are.
ERASED = "ERASED"

CUSTOMER_TABLES = [("bronze", "customers"), ("silver", "customers"), ("quarantine", "customers"), ("gold", "customer_summary")]
ORDER_TABLES = [("bronze", "orders"), ("silver", "orders"), ("quarantine", "orders")]

#: Up to so many requested ids are broadcast (about 100 MB), so that whole tables need not be shuffled to find them.
BROADCAST_IDS = 1_000_000


def requested_ids(requests: DataFrame) -> DataFrame:
    ids = requests.select("customer_id").dropna().distinct()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return rows.join(requests, "customer_id", "left_anti").select(*rows.columns)


def with_erased_ids(rows: DataFrame, requests: DataFrame) -> DataFrame:
    asked = requests.select(F.col("customer_id").alias("_asked"))
    marked = rows.join(asked, F.col("customer_id") == F.col("_asked"), "left")
    return marked.withColumn("customer_id", F.when(F.col("_asked").isNotNull(), ERASED).otherwise(F.col("customer_id"))
                             ).select(*rows.columns)


def rewrite_folder(lake: Lakehouse, path: str, affected: Callable[[DataFrame], int],
                   change: Callable[[DataFrame], DataFrame]) -> int:
    """Replace a folder's Parquet files by their changed rows; returns how many rows that affected.

    The new rows are complete in a folder beside it before the first old file goes.  If an earlier run
    stopped while it replaced the files, they are first restored from there.
    """
    spark, staged = lake.spark, f"{path}__staged"
    if path_exists(spark, f"{staged}/_SUCCESS"):
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    count = affected(rows)
    if count or path_exists(spark, staged):
        change(rows).write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return count


def erase_customers(lake: Lakehouse, requests: DataFrame) -> DataFrame:
    """Delete the customers in ``requests`` (``customer_id``) and take their ids out of all orders.

    ``requests`` must be stored outside the tables that it is erased from.  Orders of a customer are
    spread over all files, so whole tables are rewritten, one after another, but only those that hold
    a requested id.  After a stop, the same call again completes the work.  Returns the rows deleted or
    changed per table, all stored versions together.
    """
    requests = requested_ids(requests)

    def affected(rows: DataFrame) -> int:
        return rows.join(requests, "customer_id", "left_semi").count()

    found = []
    for tables, change in ((CUSTOMER_TABLES, without_customers), (ORDER_TABLES, with_erased_ids)):
        for layer, name in tables:
            versions = silver_orders_table(lake) if (layer, name) == ("silver", "orders") else None
            folders = versions.data_folders() if versions else [lake.path(layer, name)]
            erased = sum(rewrite_folder(lake, path, affected, lambda rows: change(rows, requests)) for path in folders)
            lake.spark.catalog.refreshTable(lake.qualified(layer, name))
            found.append((layer, name, erased))
    return lake.spark.createDataFrame(found, "layer STRING, table_name STRING, erased_rows BIGINT")
