"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_diff(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct row that the versions hold a different number of times.

    ``copies`` is the difference.  ``change_type`` is ``insert`` or ``delete`` where the other version
    lacks the row's key, else ``update_postimage`` (more often in ``new``) or ``update_preimage``.
    Removing and adding the copies turns ``old`` into ``new``.  Rows compare whole, NULL equal to NULL
    and NaN to NaN; a column that one version lacks is NULL there.
    """
    both = old.withColumn("_copies", F.lit(-1)).unionByName(new.withColumn("_copies", F.lit(1)), allowMissingColumns=True)
    columns = [c for c in both.columns if c != "_copies"]
    # Dealt out by key once: rows are compared, and their keys looked up, where they then are.
    rows = both.repartition(*keys).groupBy(*columns).agg(
        F.sum("_copies").alias("_copies"), F.min("_copies").alias("_least"), F.max("_copies").alias("_most"))
    same_key = Window.partitionBy(*keys)
    in_both = F.min("_least").over(same_key) < F.max("_most").over(same_key)
    added = F.col("_copies") > 0
    return rows.withColumn("_in_both", in_both).filter("_copies != 0").select(
        *columns,
        F.when(F.col("_in_both"), F.when(added, "update_postimage").otherwise("update_preimage"))
        .otherwise(F.when(added, "insert").otherwise("delete")).alias("change_type"),
        F.abs("_copies").alias("copies"))
