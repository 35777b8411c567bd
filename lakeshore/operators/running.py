"""Sums over time spans, as differences of running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_before(points: DataFrame, events: DataFrame, key: str, ts: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the events of the point's key strictly before its ``ts``.

    Events are summed per timestamp first and then merged with the points in time order, so no event
    is ever paired with a point, however many spans it lies in.  Totals run within a key's month and
    start from the sum of its earlier months (one row each), which spreads a hot key over its months.
    Both tables have ``key`` and ``ts``; 0 where nothing came before.
    """
    month = F.trunc(F.col(ts).cast("date"), "month")
    moved = (events.groupBy(key, ts).agg(F.sum(value).alias("_value")).withColumn("_point", F.lit(None)))
    asked = points.select(key, ts, F.lit(0).alias("_value"), F.struct("*").alias("_point"))
    merged = moved.select(key, ts, "_value", F.col("_point").cast(asked.schema["_point"].dataType)).unionByName(
        asked).withColumn("_month", month)
    # At equal times the points come first.
    so_far = (Window.partitionBy(key, "_month").orderBy(ts, F.col("_point").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (merged.groupBy(key, "_month").agg(F.sum("_value").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    return (merged.withColumn("_total", F.sum("_value").over(so_far)).filter(F.col("_point").isNotNull())
            .join(months, [key, "_month"]).select("_point.*", (F.col("_start") + F.col("_total")).alias(out)))
