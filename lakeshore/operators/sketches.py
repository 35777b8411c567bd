"""Approximate aggregates whose error bounds are stated up front."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: list[str], column: str, out: str,
                    log_entries: int = 14) -> DataFrame:
    """Distinct count per group by a theta sketch of 2 ** ``log_entries`` hashes.

    A sketch merges map-side, so the shuffle carries sketches, not values.  Up
    to its number of entries the count is exact; beyond, the relative standard
    deviation is about 0.8% at 14.
    """
    return df.groupBy(*group).agg(F.theta_sketch_estimate(F.theta_sketch_agg(column, log_entries)).alias(out))


def approx_percentiles(df: DataFrame, group: list[str], column: str,
                       quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Quantile sketch per group: each value is within rank error n / accuracy."""
    qs = list(quantiles.values())
    agg = df.filter(F.col(column).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(column, qs, accuracy).alias("_q"))
    return agg.select(*group, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, column: str, min_share: float, out: str,
                  candidate_share: float | None = None) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with their counts.

    A frequent-items sketch (Karp et al.) names every value above
    ``candidate_share`` in one pass, with false positives but no misses; it
    holds at most 1 / candidate_share entries.  Those candidates are then
    counted exactly in a second pass against a broadcast list of that bounded
    size, and kept when their share reaches ``min_share``.
    """
    candidate_share = candidate_share or min_share * 0.9
    found = df.select(column).freqItems([column], candidate_share).first()[0]
    candidates = [v for v in found if v is not None]
    if not candidates:
        return df.sparkSession.createDataFrame(
            [], f"{column} {df.schema[column].dataType.simpleString()}, {out} BIGINT")
    # One pass: candidates keep their value, every other row counts under NULL,
    # so the same aggregation yields the candidates' counts and the total.
    tagged = df.select(F.when(F.col(column).isin(candidates), F.col(column)).alias(column))
    counts = tagged.groupBy(column).agg(F.count(F.lit(1)).alias(out))
    total = F.sum(out).over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .filter(F.col(column).isNotNull() & (F.col(out) >= F.lit(min_share) * F.col("_total")))
            .drop("_total"))
