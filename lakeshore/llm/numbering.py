"""Gapless row numbers in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, order: list[str], number: str, parts: int) -> DataFrame:
    """``rows`` with ``number``, counting from 0 without gaps in each ``group``.

    Every group is cut into ``parts`` by a hash of the ``order`` columns.  Each part is sorted and
    numbered by one task and starts after the rows of the parts before it, so the largest group
    needs no larger tasks than the others.  ``rows`` is read twice.
    """
    placed = rows.withColumn("_part", F.pmod(F.xxhash64(*order, F.lit("part")), F.lit(parts)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("n"))
               .select(group, "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (placed.withColumn("_place", place).join(offsets, [group, "_part"])
            .withColumn(number, (F.col("_offset") + F.col("_place") - 1).cast("bigint"))
            .drop("_part", "_offset", "_place"))
