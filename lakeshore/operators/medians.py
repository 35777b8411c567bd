"""Exact medians of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(rows: DataFrame, keys: list[str], value: str, width: float, name: str = "median") -> DataFrame:
    """The median of ``value`` per group; for an even count, the mean of the middle two.

    Values are first counted in buckets of ``width``.  Only the one or two buckets that hold the middle
    are looked at value by value, so no task sorts a whole group.  NULLs don't count.  Numbers of any
    type are fine; exact ones keep their digits up to the final mean.
    """
    rows = rows.filter(F.col(value).isNotNull()).select(*keys, value, F.floor(F.col(value) / width).alias("_bucket"))
    group = Window.partitionBy(*keys)
    smaller = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    n, before, total = F.col("_n"), F.col("_before"), F.col("_total")
    lower, upper = F.floor((total - 1) / 2), F.floor(total / 2)  # positions from 0; equal for odd counts

    buckets = (rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select(*keys, "_bucket", "_n", F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_before"),
                       F.sum("_n").over(group).alias("_total"))
               .filter((before <= upper) & (before + n > lower)).drop("_n"))
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, -1))
    values = (rows.join(buckets, [*keys, "_bucket"])
              .groupBy(*keys, "_bucket", value, "_before", "_total").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", before + F.coalesce(F.sum("_n").over(inside), F.lit(0))))

    def at(position):
        return F.max(F.when((before <= position) & (before + n > position), F.col(value))).cast("double")

    return values.groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias(name))
