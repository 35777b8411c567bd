"""How orders move from status to status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.medians import exact_median
from lakeshore.session import materialize
from lakeshore.sources.extracts import Extracts


def status_steps(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Each change of an order's status, with the seconds spent in the status it leaves.

    Daily extracts and change batches are read as one history.  Of several statuses that an order has
    at one time, the greatest counts.
    """
    seen = (orders.select("order_id", "order_status", F.col("extracted_at").alias("at"))
            .unionByName(updates.select("order_id", "order_status", F.col("updated_at").alias("at")))
            .dropna())
    statuses = seen.groupBy("order_id", "at").agg(F.max("order_status").alias("status"))
    history = Window.partitionBy("order_id").orderBy("at")
    entered = (statuses.withColumn("before", F.lag("status").over(history))
               .filter("before IS NULL OR before != status"))
    return (entered.withColumn("since", F.lag("at").over(history)).filter("before IS NOT NULL")
            .select("order_id", F.col("before").alias("from_status"), F.col("status").alias("to_status"),
                    F.expr("CAST(CAST(at - since AS INTERVAL SECOND) AS DECIMAL(18, 6))").alias("seconds")))


def order_status_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """How often orders go from one status to another, and the median hours it takes."""
    pair = ["from_status", "to_status"]
    steps = materialize(status_steps(orders, updates))
    counts = (steps.groupBy("order_id", *pair).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*pair).agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("orders")))
    medians = exact_median(steps, pair, "seconds", width=3600, name="median_seconds")
    return counts.join(medians, pair).select(
        *pair, "transitions", "orders", (F.col("median_seconds") / 3600).alias("median_hours"))


def order_status_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return order_status_transitions(src.orders, src.order_updates)


ORDER_STATUS_TRANSITIONS_SQL = """
WITH h AS (SELECT order_id, extracted_at AS seen_at, order_status FROM orders_raw
           UNION ALL SELECT order_id, updated_at, order_status FROM order_updates),
s AS (SELECT order_id, seen_at, max(order_status) AS status FROM h
      WHERE order_id IS NOT NULL AND order_status IS NOT NULL GROUP BY 1, 2),
e AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY seen_at) AS from_status FROM s),
t AS (SELECT *, lag(seen_at) OVER (PARTITION BY order_id ORDER BY seen_at) AS since FROM e
      WHERE from_status IS DISTINCT FROM status)
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       median(epoch_us(seen_at) - epoch_us(since)) / 3600e6 AS median_hours
FROM t WHERE from_status IS NOT NULL GROUP BY 1, 2"""
