"""Next timestamp of the same key, without gathering a key's history in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_timestamp(pairs: DataFrame, keys: list[str], ts: str, out: str) -> DataFrame:
    """Add ``out``: the least ``ts`` of the same key strictly greater than the row's.

    ``pairs`` must be distinct on (keys, ts).  Rows are grouped by key *and*
    calendar month, so even a key holding a large share of all rows is spread
    over one group per month: the next timestamp within the month comes from
    a window on that group, and for a month's last row it is the first
    timestamp of the key's next non-empty month, from a table of one row per
    (key, month).
    """
    bucketed = pairs.withColumn("_month", F.trunc(F.col(ts).cast("date"), "month"))
    within = Window.partitionBy(*keys, "_month").orderBy(ts)
    bucketed = bucketed.withColumn("_next_in_month", F.lead(ts).over(within))
    months = bucketed.groupBy(*keys, "_month").agg(F.min(ts).alias("_first"))
    # One row per key and non-empty month: bounded by the calendar per key.
    following = Window.partitionBy(*keys).orderBy("_month")
    months = months.withColumn("_next_month_first", F.lead("_first").over(following)).drop("_first")
    return (bucketed.join(months, [*keys, "_month"])
            .withColumn(out, F.coalesce(F.col("_next_in_month"), F.col("_next_month_first")))
            .drop("_month", "_next_in_month", "_next_month_first"))
