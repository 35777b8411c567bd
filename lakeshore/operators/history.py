"""Current-state and history views of tables with one row per change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.sequences import next_timestamp


def validity_intervals(df: DataFrame, key: str, ts: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       current: str = "is_current") -> DataFrame:
    """Type-2 history: each distinct row gets the interval it was current in.

    ``valid_to`` is the least ``ts`` of the same key strictly greater than the
    row's own.  It is computed on the distinct (key, ts) pairs, so rows sharing
    a timestamp share an interval and repeated rows cost nothing extra, and
    per (key, month) so one key's long history is not sorted in one task.
    """
    rows = df.filter(F.col(key).isNotNull()).distinct()
    stamps = rows.select(key, ts).distinct()
    intervals = next_timestamp(stamps, [key], ts, valid_to)
    return (rows.join(intervals, [key, ts], "inner")
            .withColumn(valid_from, F.col(ts))
            .withColumn(current, F.col(valid_to).isNull())
            .select(*df.columns, valid_from, valid_to, current))
