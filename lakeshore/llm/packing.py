"""Batches of documents of similar length, padded as little as possible.

A training batch is padded to its longest sequence.  Sequences are therefore sorted into length
buckets whose bounds minimise the padding over the whole corpus: dynamic programming over the global
histogram of lengths finds the best bounds exactly.  Inside a bucket, batches are filled up to a
token budget.

Documents longer than the context are cut into sequences of that length, so lengths, and with them
the histogram, are bounded whatever the corpus holds.

Defined results: a document without tokens, NULL included, is one sequence of length 0.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.numbering import number_rows
from lakeshore.session import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sequences that one task numbers.
TASK_ROWS = 1_000_000


@dataclass
class Tokenizer:
    """A byte-pair tokenizer from its rank file; travels as text, is built once per process."""
    ranks: bytes

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str | None) -> int:
        return len(self.encoding.encode_ordinary(text)) if text else 0


def token_count_column(spark: SparkSession, text: str, vocabulary: str | None = None) -> Column:
    """The number of tokens of a text; ``vocabulary`` is a rank file readable by the driver."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        shared = spark.sparkContext.broadcast(Tokenizer(file.read()))

    @F.pandas_udf("bigint")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.count(text) for text in texts], dtype="int64")

    return tokens(text)


def best_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` length buckets with the least padding in total."""
    lengths = np.array(sorted(counts), dtype=float)
    number = np.concatenate([[0], np.cumsum([counts[int(n)] for n in lengths])])
    tokens = np.concatenate([[0], np.cumsum([counts[int(n)] * n for n in lengths])])
    size = len(lengths)
    # padding[i, j]: of one bucket holding the lengths i to j
    padding = lengths * (number[1:] - number[:-1, None]) - (tokens[1:] - tokens[:-1, None])
    padding[np.tril_indices(size, -1)] = np.inf
    best, cuts = padding[0] if size else np.zeros(0), []
    for _ in range(1, min(buckets, size)):
        total = np.concatenate([[np.inf], best[:-1]])[:, None] + padding
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    bounds, last = [], size - 1
    for cut in reversed(cuts):
        bounds.append(int(lengths[last]))
        last = cut[last] - 1
    return sorted([*bounds, int(lengths[last])] if size else [])


def pack(docs: DataFrame, context: int = 2048, buckets: int = 8, batch_tokens: int = 1 << 16,
         vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence with its place in a batch.

    Columns: the id, ``sequence`` (number within the document), ``n_tokens``, ``bucket``,
    ``padded_tokens`` (the bucket's bound), ``batch`` (number within the bucket) and ``slot``.
    Each batch holds at most ``batch_tokens`` tokens, padding included.
    """
    counted = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                          token_count_column(docs.sparkSession, text_col, vocabulary).alias("total"))
    last = F.greatest(F.lit(0), F.ceil(F.col("total") / context) - 1).cast("int")
    sequences = materialize(
        counted.withColumn("sequence", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("n_tokens", F.least(F.lit(context), F.col("total") - F.col("sequence") * context)))
    histogram = {r["n_tokens"]: r["count"] for r in sequences.groupBy("n_tokens").count().collect()}
    bounds = best_bounds(histogram, buckets) or [0]

    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("n_tokens")))
    placed = (sequences.withColumn("bucket", bucket)
              .withColumn("padded_tokens", F.element_at(F.array(*map(F.lit, bounds)), F.col("bucket") + 1)))
    parts = max(1, sum(histogram.values()) // (TASK_ROWS * len(bounds)))
    numbered = number_rows(placed, "bucket", ["id", "version", "sequence"], "place", parts)
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.lit(1), "padded_tokens")))
    return numbered.select(F.col("id").alias(id_col), "sequence", "n_tokens", "bucket", "padded_tokens",
                           F.floor(F.col("place") / capacity).alias("batch"),
                           (F.col("place") % capacity).alias("slot"))
