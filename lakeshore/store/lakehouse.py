"""Layered table storage: one catalog database per layer, Parquet files per table.

Tables live at ``<root>/<layer>/<name>`` and are registered as external tables in
``<prefix><layer>`` so they can be queried by name and listed per layer.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import path_exists, shared_dir

LAYERS = ("landing", "bronze", "silver", "gold", "audit", "quarantine", "sandbox")


class Lakehouse:
    """Reads and writes the tables of one lakehouse root."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._databases: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None) -> "Lakehouse":
        """A new, empty lakehouse under ``base`` (default: the shared folder).

        Each run gets its own folder and database prefix, so concurrent runs and
        lazily read results of earlier runs never see each other's files.
        """
        run = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S") + "_" + uuid.uuid4().hex[:8]
        base = (base or f"{shared_dir(spark)}/lakeshore").rstrip("/")
        return cls(spark, f"{base}/run_{run}", prefix=f"ls_{run}_")

    # -- names ---------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def ensure_layer(self, layer: str) -> None:
        db = self.database(layer)
        with self._lock:
            if db not in self._databases:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
                self._databases.add(db)

    # -- writes --------------------------------------------------------------
    def overwrite(self, layer: str, name: str, df: DataFrame,
                  partition_by: list[str] | None = None) -> int:
        """Replace a table and return the number of rows written.

        The count is taken with ``observe`` while writing, not by a second scan.
        """
        self.ensure_layer(layer)
        obs = Observation(f"{layer}.{name}.{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", self.path(layer, name)).saveAsTable(self.qualified(layer, name))
        return int(obs.get["rows"])

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Add rows to a table; a table stored by an earlier session is registered first."""
        self.ensure_layer(layer)
        if not self.exists(layer, name) and path_exists(self.spark, self.path(layer, name)):
            self.spark.sql(f"CREATE TABLE {self.qualified(layer, name)} "
                           f"USING parquet LOCATION '{self.path(layer, name)}'")
        if self.exists(layer, name):
            df.write.mode("append").format("parquet").insertInto(self.qualified(layer, name))
        else:
            (df.write.mode("append").format("parquet")
             .option("path", self.path(layer, name)).saveAsTable(self.qualified(layer, name)))

    def create_view(self, layer: str, name: str, select_sql: str) -> None:
        """Create or replace a persistent view; ``{layer}`` placeholders name databases."""
        self.ensure_layer(layer)
        body = select_sql.format(**{lay: f"`{self.database(lay)}`" for lay in LAYERS})
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {body}")

    def attach(self) -> list[tuple[str, str]]:
        """Register every table stored under this root in the session catalog.

        For a lakehouse written by another session: plain tables are
        registered at their folder (partitions recovered), versioned tables at
        their latest snapshot.  Returns the (layer, table) pairs registered.
        """
        from lakeshore.store.versioned import VersionedTable
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        attached = []
        for layer in LAYERS:
            folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}")
            fs = folder.getFileSystem(conf)
            if not fs.exists(folder):
                continue
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if not status.isDirectory() or name.startswith(("_", ".")) or name.endswith("__staged"):
                    continue
                self.ensure_layer(layer)
                path = self.path(layer, name)
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/history")):
                    table = VersionedTable(self, layer, name)
                    entries = table._entries()
                    snapshots = [v for v, e in entries.items() if e["kind"] == "snapshot"]
                    if snapshots:
                        table._register(max(snapshots))
                else:
                    self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, name)} "
                                   f"USING parquet LOCATION '{path}'")
                    if self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").filter(
                            "col_name = '# Partition Information'").count():
                        self.spark.catalog.recoverPartitions(f"{self.database(layer)}.{name}")
                attached.append((layer, name))
        return attached

    # -- reads ---------------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def tables(self) -> list[tuple[str, str]]:
        """(layer, table) for every table in every layer, views excluded."""
        out = []
        for layer in LAYERS:
            if not self.spark.catalog.databaseExists(self.database(layer)):
                continue
            for t in self.spark.catalog.listTables(self.database(layer)):
                if t.tableType != "VIEW" and not t.isTemporary:
                    out.append((layer, t.name))
        return sorted(out)


AUDIT_TABLE = ("audit", "pipeline_audit")
AUDIT_DDL = "pipeline_name STRING, dataset_name STRING, row_count BIGINT, status STRING, load_timestamp TIMESTAMP"


class AuditLog:
    """Append-only record of every successful stage output."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.rows: list[tuple] = []
        self._lock = threading.Lock()

    def record(self, pipeline_name: str, dataset_name: str, row_count: int,
               status: str = "SUCCESS") -> None:
        """Append one audit row right after the stage's write succeeded."""
        with self._lock:  # appends to one table are serialised
            ts = datetime.now(timezone.utc)
            row = (pipeline_name, dataset_name, int(row_count), status, ts)
            df = self.lake.spark.createDataFrame([row], AUDIT_DDL)
            self.lake.append(*AUDIT_TABLE, df)
            self.rows.append(row)

    def appended(self) -> DataFrame:
        """The rows this log object appended, in the audit table's schema."""
        return self.lake.spark.createDataFrame(self.rows, AUDIT_DDL)

    def trail(self) -> DataFrame:
        """Every audit row, newest first."""
        return self.lake.table(*AUDIT_TABLE).orderBy(F.desc("load_timestamp"))
