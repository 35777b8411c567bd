"""Ranking without a single-task global window.

``rank() OVER (ORDER BY v DESC)`` with no partition runs in one task.  Here the
rank is 1 plus the number of rows with a strictly greater value, computed over
the distinct values only: values are spread over range buckets whose bounds
come from a quantile sketch, each bucket ranks its values in parallel, and the
bucket totals (one row per bucket) give each bucket's offset.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import materialize

DEFAULT_BUCKETS = 64


def _bucket_expr(value: str, bounds: list[float]):
    """Bucket 0 holds the largest values: the number of bounds above the value.

    Equal values always share a bucket; NaN, the greatest value, lands in 0.
    """
    if not bounds:
        return F.lit(0)
    return reduce(operator.add, [F.when(F.col(value) < F.lit(b), 1).otherwise(0) for b in bounds])


def rank_desc(df: DataFrame, value: str, rank_col: str = "rank",
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``rank_col``: 1 + rows with a strictly greater ``value``.

    Equal values share a rank and leave a gap (30, 30, 10 rank 1, 1, 3).  NULL
    values rank after every non-NULL value and share one rank.
    """
    df = materialize(df)  # ranked by its values, then joined to the ranks
    # One row per distinct value, read by four later steps: computed once.
    counts = materialize(df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    bounds = sorted(set(counts.approxQuantile(value, [i / buckets for i in range(1, buckets)], 0.001)))
    bucketed = counts.withColumn("_b", _bucket_expr(value, bounds))
    # Rows above each value within its bucket: distinct values, so a row frame works.
    w = Window.partitionBy("_b").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_above", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per bucket: a bounded table, so its window and broadcast are cheap.
    totals = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_b", "_offset")
    ranks = (local.join(F.broadcast(offsets), "_b")
             .select(value, (F.lit(1) + F.col("_offset") + F.col("_above")).cast("int").alias(rank_col)))
    non_null_total = totals.agg(F.coalesce(F.sum("_bn"), F.lit(0)).alias("_all"))
    ranked = df.join(ranks, value, "left")
    return ranked.withColumn(
        rank_col,
        F.when(F.col(value).isNull(), (F.lit(1) + non_null_total.select("_all").scalar()).cast("int"))
        .otherwise(F.col(rank_col)))


def top_n_with_ties(df: DataFrame, group: str, value: str, n: int, rank_col: str = "rank",
                    salt_buckets: int = 16, salt_key: str | None = None) -> DataFrame:
    """Rows whose rank within ``group`` (1 + rows with a strictly greater value) is <= n.

    A hot group is first cut into salted sub-groups, each keeping its own top n
    with ties: a row beaten by n rows of its sub-group is beaten by at least n
    in the group.  The survivors (at most a few n per sub-group) are ranked
    again per group.
    """
    salt_source = F.col(salt_key) if salt_key else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salt_buckets)))
    w1 = Window.partitionBy(group, "_salt").orderBy(F.desc(value))
    survivors = salted.withColumn("_r1", F.rank().over(w1)).filter(F.col("_r1") <= n).drop("_r1", "_salt")
    w2 = Window.partitionBy(group).orderBy(F.desc(value))
    return (survivors.withColumn(rank_col, F.rank().over(w2).cast("int"))
            .filter(F.col(rank_col) <= n))
