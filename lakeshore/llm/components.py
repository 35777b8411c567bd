"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For every node that is not the least of its component a row ``node``, ``root``.

    ``links`` holds pairs ``a``, ``b``.  Each round hangs a node's larger neighbours, then its
    smaller ones, below the least node it knows, so components shrink to stars in about log(n)
    rounds.  No neighbourhood is ever gathered in one place: the least neighbour is an aggregate,
    and what follows is a join.
    """
    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = materialize(edges.filter("a != b").distinct())
        return edges, tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.join(least, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, new_state = stored(smaller.union(least))
        if new_state == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new_state
