"""As-of lookup: the value in force at each event's time.

Spark has no as-of join.  Each price row becomes an interval
[effective_from, next effective_from) and the intervals are cut at month
boundaries, so the join key is (product, month): an event meets only the few
intervals of its own product and month, and a best-selling product's events
spread over as many join keys as there are months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.sequences import next_timestamp


def asof_lookup(events: DataFrame, event_key: str, event_ts: str,
                points: DataFrame, point_key: str, point_ts: str, value: str,
                out: str) -> DataFrame:
    """Add ``out``: the ``value`` of the latest point with ``point_ts <= event_ts``.

    Points with a NULL value are ignored; among points sharing a timestamp the
    greatest value wins; events before any point get NULL.  Every event row is
    kept, repeats included.
    """
    pts = (points.filter(F.col(value).isNotNull() & F.col(point_key).isNotNull() & F.col(point_ts).isNotNull())
           .groupBy(point_key, point_ts).agg(F.max(value).alias("_value")))
    intervals = next_timestamp(pts, [point_key], point_ts, "_until")
    # Months an interval covers.  Later events look up the last month of any point, in which
    # every open interval is still in force.
    last_month = F.trunc(pts.select(F.max(point_ts)).scalar(), "month")
    months = intervals.withColumn("_month", F.explode(F.sequence(
        F.trunc(F.col(point_ts), "month"),
        F.coalesce(F.trunc("_until", "month"), last_month),
        F.expr("INTERVAL 1 MONTH"))))
    ev = events.withColumn("_month", F.least(F.trunc(F.col(event_ts), "month"), last_month))
    right = months.select(F.col(point_key).alias("_pk"), F.col(point_ts).alias("_pts"),
                          "_until", F.col("_month").alias("_pm"), "_value")
    cond = ((ev[event_key] == F.col("_pk")) & (ev["_month"] == F.col("_pm"))
            & (F.col("_pts") <= ev[event_ts])
            & (F.col("_until").isNull() | (ev[event_ts] < F.col("_until"))))
    # Merged, never broadcast: an interval has a row for each of its months, which size estimates do not see.
    joined = ev.join(right.hint("merge"), cond, "left")
    return joined.drop("_pk", "_pts", "_until", "_pm", "_month").withColumnRenamed("_value", out)
