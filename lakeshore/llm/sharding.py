"""Histogram sort: split a table into shards of nearly equal bytes with one exchange.

The rows are ordered by a hexadecimal key.  The boundaries between shards are found by counting,
not by sorting: every round counts the exact bytes below 4,096 candidate boundaries per open
splitter and descends into the one candidate interval that holds the wanted byte position, until
the boundary is within the tolerance or a single key is left.  Three or four rounds over a thin
table (key and size) settle any number of rows; only then do the rows move, once.

Defined results: rows with equal keys share a shard; an empty table has no shards; a NULL size
counts as 0 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.numbering import number_rows
from lakeshore.session import materialize

#: Hexadecimal digits a round resolves: 16 ** 3 candidate boundaries per splitter.
DIGITS_PER_ROUND = 3
#: Sorts after every hexadecimal digit: ``prefix + AFTER`` is the end of a prefix's interval.
AFTER = "~"


@dataclass
class _Splitter:
    """A boundary being searched: ``below`` bytes lie before the interval of ``prefix``."""
    target: float
    prefix: str = ""
    below: int = 0
    boundary: str | None = None


def content_key(text: str, doc_id: str) -> Column:
    """Order by content, then id: equal texts are neighbours, and a boundary may still fall
    inside a large group of copies."""
    def digits(column: str) -> Column:
        return F.lpad(F.hex(F.xxhash64(column)), 16, "0")
    return F.concat(digits(text), digits(doc_id))


def byte_splitters(rows: DataFrame, key: str, size: str, shards: int,
                   tolerance: float) -> list[str]:
    """``shards - 1`` ascending key boundaries that cut ``rows`` into equal shares of bytes.

    ``rows`` is read once per round.  The driver receives at most 4,096 sums per open splitter.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    slack = tolerance * total / shards
    splitters = [_Splitter(total * i / shards) for i in range(1, shards)]
    length = 0
    while active := [s for s in splitters if s.boundary is None]:
        prefixes = sorted({s.prefix for s in active})
        length += DIGITS_PER_ROUND
        cells = (rows.filter(F.substring(key, 1, length - DIGITS_PER_ROUND).isin(prefixes))
                 .groupBy(F.substring(key, 1, length).alias("cell"))
                 .agg(F.sum(size).alias("bytes"), (F.min(key) == F.max(key)).alias("single"))
                 .orderBy("cell").collect())
        for s in active:
            _descend(s, [c for c in cells if c["cell"].startswith(s.prefix)], slack)
    return [s.boundary for s in splitters]


def _descend(splitter: _Splitter, cells: list, slack: float) -> None:
    """Move a splitter into the cell that holds its target, or settle it on an edge of that cell."""
    below = splitter.below
    for i, cell in enumerate(cells):
        end = below + cell["bytes"]
        if end >= splitter.target or i == len(cells) - 1:
            before, after = splitter.target - below, end - splitter.target
            if cell["single"] or min(before, after) <= slack:
                splitter.boundary = cell["cell"] + (AFTER if after < before else "")
            splitter.prefix, splitter.below = cell["cell"], below
            return
        below = end
    splitter.boundary = AFTER


def histogram_sort(rows: DataFrame, key: str, size: str, shards: int = 16,
                   tolerance: float = 0.001, run_bytes: int = 128 << 20) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ from their equal share by at most ``tolerance`` or one key.  A shard larger
    than ``run_bytes`` is laid out as several sorted runs, each the work of one task, so tasks
    stay small however large the shards are.
    """
    sizes = materialize(rows.select(F.col(key).alias("key"),
                                    F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("bytes")))
    splitters = byte_splitters(sizes, "key", "bytes", shards, tolerance)
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    runs = max(1, -(-total // (shards * run_bytes)))
    # A row's shard is the number of splitters at or below its key.
    shard = (F.size(F.filter(F.array(*map(F.lit, splitters)), lambda s: s <= F.col(key)))
             if splitters else F.lit(0))
    return number_rows(rows.withColumn("shard", shard), "shard", [key], "slot", runs)
