"""Pairs of texts that may be similar, found by their rarest shingles without missing any.

A text is the set of its shingles, repeated ones numbered, in one order for all texts.  All shingles
that two texts share lie at or behind the first shared one, so in similar texts that one stands near
the beginning of both: within the first fifth for a similarity of 0.8.  Only these beginnings are
joined.  The order may be any; rare shingles come first because few texts meet in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.bag_minhash import GOLDEN, mix, shingles, sort_each
from lakeshore.llm.storage import stored
from lakeshore.llm.text import slices
from lakeshore.session import materialize

#: Shingles are counted in so many buckets; a shared bucket only makes a shingle look more common.
BUCKETS = 1 << 20
SLICE_CHARS = 1 << 21
#: Keeps pairs exactly at the threshold despite rounding.
ROUNDING = 1e-6


def numbered_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; the n-th occurrence has a hash of its own."""
    docs, hashes, counts = shingles(texts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    tokens, again = np.repeat(hashes, counts), np.flatnonzero(number)
    tokens[again] = mix(tokens[again] + number[again].astype(np.uint64) * GOLDEN)
    return np.repeat(docs, counts), tokens


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(BUCKETS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """The number of shingles in each bucket over the column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            rows = [t or "" for t in batch["text"]]
            for part in slices(rows, SLICE_CHARS):
                np.add.at(found, _bucket(numbered_shingles(rows[part])[1]), 1)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": used, "n": found[used]})

    counts = (texts.select("text").mapInPandas(count, "bucket BIGINT, n BIGINT")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    frequencies = np.zeros(BUCKETS, np.int64)
    frequencies[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return frequencies


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """The beginning of every text: ``token``, and with it ``node``, ``class``, the text's ``size``
    in shingles and how many of them are ``left`` from this one on."""
    ranks = np.empty(BUCKETS, np.uint64)
    ranks[np.argsort(shingle_frequencies(texts), kind="stable")] = np.arange(BUCKETS)
    ranks = texts.sparkSession.sparkContext.broadcast(ranks)

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [t or "" for t in batch["text"]]
            for part in slices(rows, SLICE_CHARS):
                docs, tokens = numbered_shingles(rows[part])
                # The bucket's rank in place of its number: rare shingles sort first, and all stay distinct.
                tokens = ranks.value[_bucket(tokens)] * np.uint64(2 ** 64 // BUCKETS) + tokens // np.uint64(BUCKETS)
                sizes = np.bincount(docs, minlength=part.stop - part.start)
                sort_each(tokens, sizes)
                left = np.cumsum(sizes)[docs] - np.arange(len(docs))
                size = sizes[docs]
                near = left >= threshold * size - ROUNDING
                docs = docs[near] + part.start
                yield pd.DataFrame({"token": tokens[near].view(np.int64), "node": batch["node"].to_numpy()[docs],
                                    "class": batch["class"].to_numpy()[docs], "size": size[near], "left": left[near]})

    return texts.select("node", "class", "text").mapInPandas(
        beginnings, "token BIGINT, node BIGINT, class BIGINT, size BIGINT, left BIGINT")


def possible_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different classes, each a struct of ``node`` and ``class``.

    ``texts`` has ``node``, ``class`` and ``text``.  Every pair of at least ``threshold`` is found.
    """
    with stored(rare_shingles(texts, threshold)) as rare:
        # Most shingles occur in one class only.
        several = (rare.groupBy("token").agg((F.min("class") != F.max("class")).alias("several"))
                   .filter("several").select("token"))
        rare = materialize(rare.join(several, "token"))
    # In a pair of different classes at most one text is of the shingle's main class, so the members
    # of a large class never meet each other.
    rare = rare.join(rare.groupBy("token").agg(F.mode("class").alias("main")), "token")
    member = F.struct("node", "class")
    one = rare.filter("class != main").select("token", member.alias("one"), "size", "left")
    other = rare.select("token", member.alias("other"), F.col("size").alias("other_size"),
                        F.col("left").alias("other_left"))
    most_shared = F.least("left", "other_left")
    return (one.join(other, "token")
            .filter(F.col("one.class") != F.col("other.class"))
            .filter((1 + threshold) * most_shared >= threshold * (F.col("size") + F.col("other_size")) - ROUNDING)
            .select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct())
