"""Apply an upsert to a partitioned table by rewriting only the touched partitions."""

from __future__ import annotations

import operator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import merge_upsert
from lakeshore.session import materialize
from lakeshore.store.lakehouse import Lakehouse


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _literal(v) -> str:
    if v is None:
        return "NULL"
    text = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return str(v) if isinstance(v, (int, float)) else f"'{text}'"


def rewrite_partitions(lake: Lakehouse, layer: str, name: str, changes: DataFrame,
                       keys: list[str], partition_cols: list[str]) -> list[tuple]:
    """Upsert ``changes`` into a partitioned table, rewriting touched partitions only.

    A partition is touched when it holds a row being replaced, or receives a
    replacement or an inserted row (so a row that changes month touches both
    months).  Only those partitions are read, merged, staged and written back
    with dynamic partition overwrite; every other partition keeps its files.
    A touched partition left without rows is overwritten with nothing, so that a
    later session does not find its old files, and dropped from the table.
    Returns the touched partition values.
    """
    spark = lake.spark
    table = lake.table(layer, name)
    cols = table.columns
    changes = materialize(changes.select(*cols))
    old_parts = table.join(changes.select(*keys), keys, "left_semi")
    touched_df = materialize(old_parts.select(*partition_cols).union(changes.select(*partition_cols)).distinct())
    # One row per partition value: bounded by the table's partition count.
    touched = [tuple(r) for r in touched_df.collect()]
    if not touched:
        return []
    # Rows without a partition value form a partition too.
    same = reduce(operator.and_, [table[c].eqNullSafe(touched_df[c]) for c in partition_cols])
    in_touched = table.join(F.broadcast(touched_df), same, "left_semi").select(*cols)
    merged = merge_upsert(in_touched, changes, keys)
    staged_path = f"{lake.path(layer, name)}__staged"
    merged.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path).select(*cols)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        staged.write.insertInto(lake.qualified(layer, name), overwrite=True)
    present = {tuple(r) for r in staged.select(*partition_cols).distinct().collect()}
    for part in touched:
        if part not in present:
            spec = ", ".join(f"{c} = {_literal(v)}" for c, v in zip(partition_cols, part))
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in table.schema
                                if f.name not in partition_cols)
            spark.sql(f"INSERT OVERWRITE {lake.qualified(layer, name)} PARTITION ({spec}) SELECT {nothing} WHERE false")
            spark.sql(f"ALTER TABLE {lake.qualified(layer, name)} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(lake.qualified(layer, name))
    return touched
