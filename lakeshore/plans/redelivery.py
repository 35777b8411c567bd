"""Replace the orders of daily files that were delivered again with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.plans.refresh import refresh_gold
from lakeshore.plans.silver import quarantine_orders, valid_orders
from lakeshore.session import materialize
from lakeshore.sources.extracts import ORDERS_SCHEMA
from lakeshore.sources.landing import add_lineage
from lakeshore.store.lakehouse import AuditLog, Lakehouse
from lakeshore.store.versioned import VersionedTable

FILE = "extract_file"


class OrderLayers:
    """Orders in bronze, silver and quarantine, with versions in each layer."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.bronze, self.silver, self.quarantine = (
            VersionedTable(lake, layer, "orders", keys=["order_id"]) for layer in ("bronze", "silver", "quarantine"))

    def load(self, orders: DataFrame) -> int:
        """First load of all files; returns the version of silver orders."""
        self.bronze.write(add_lineage(orders, source_file=F.col(FILE)), "WRITE")
        rows = self.bronze.read().select(*ORDERS_SCHEMA.fieldNames())
        self.quarantine.write(quarantine_orders(rows), "WRITE")
        return self.silver.write(valid_orders(rows), "WRITE")

    def file_totals(self, files: DataFrame, side: str) -> DataFrame:
        """Rows of each file in bronze and silver, and its revenue, in columns named for ``side``."""
        files = F.broadcast(files)  # one row per file
        bronze = self.bronze.read().join(files, FILE, "left_semi").groupBy(FILE).agg(
            F.count(F.lit(1)).alias(f"bronze_{side}"))
        silver = self.silver.read().join(files, FILE, "left_semi").groupBy(FILE).agg(
            F.count(F.lit(1)).alias(f"silver_{side}"), F.sum("total_amount").alias(f"revenue_{side}"))
        return files.join(bronze, FILE, "left").join(silver, FILE, "left").fillna(0, [f"bronze_{side}", f"silver_{side}"])


def replace_redelivered_files(layers: OrderLayers, files: DataFrame, orders: DataFrame, built_from: int) -> DataFrame:
    """Put the newly delivered ``orders`` in place of all rows of their ``files``, through to gold.

    ``files`` has one row per file, also for one that is empty now.  Each layer takes all files in one
    commit, so none is ever half replaced.  After a stop, the same call again completes the work:
    replaced rows are replaced by the same ones.  ``built_from`` is the version of silver orders that
    the gold tables were built from.  Returns each file's rows and revenue before and after.
    """
    files = materialize(files)
    before = layers.file_totals(files, "before")
    version = layers.bronze.replace(add_lineage(orders, source_file=F.col(FILE)), files)
    rows = layers.bronze.appended(version).select(*ORDERS_SCHEMA.fieldNames())
    layers.quarantine.replace(quarantine_orders(rows), files)
    layers.silver.replace(valid_orders(rows), files)
    refresh_gold(layers.lake, AuditLog(layers.lake), layers.silver, built_from)
    return before.join(layers.file_totals(files, "after"), FILE).select(
        FILE, "bronze_before", "bronze_after", "silver_before", "silver_after", "revenue_before", "revenue_after")
