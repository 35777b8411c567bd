"""Column and partition profiles of DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _type_name(dtype) -> str:
    return dtype.simpleString().lower()


def describe_columns(df: DataFrame) -> DataFrame:
    """position, column_name, data_type and null_count for each column, one scan."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = ", ".join(f"{i + 1}, '{f.name}', '{_type_name(f.dataType)}', c{i}" for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {stacked}) AS (position, column_name, data_type, null_count)"
    ).select(F.col("position").cast("int"), "column_name", "data_type", F.col("null_count").cast("bigint"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, row count, NULL count and exact distinct non-NULL count.

    Each column has an aggregation of its own, which reads only that column, so a
    task holds the distinct values of one column at a time.  NaN counts as one
    value and is not NULL.
    """
    def profile(field) -> DataFrame:
        c = F.col(f"`{field.name}`")
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(c.isNull()).alias("null_count"),
                      F.count_distinct(c).alias("distinct_count")).select(
            F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
            F.lit(_type_name(field.dataType)).alias("data_type"), "row_count", "null_count", "distinct_count")

    return reduce(DataFrame.unionByName, [profile(field) for field in df.schema.fields])


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition (empty partitions have no row)."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def repartition_table(df: DataFrame, partitions: int) -> tuple[DataFrame, int]:
    """Spread rows round-robin over ``partitions`` and report the partition count."""
    spread = df.repartition(partitions)
    return spread, spread.rdd.getNumPartitions()


def cached_count(df: DataFrame) -> int:
    """Cache a table, fill the cache with a count, release it; returns the count."""
    cached = df.cache()
    try:
        return cached.count()
    finally:
        cached.unpersist()


def table_preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a table; with ``order_by`` the same rows every time (a top-n, no full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
