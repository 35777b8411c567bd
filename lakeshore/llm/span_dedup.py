"""Removal of passages that repeat across documents, by hashes of runs of sentences.

Every sentence is part of runs of consecutive sentences: the shortest run that starts with it, and
the shortest that ends with it, of at least two sentences and ``RUN_WORDS`` words.  (A sentence of
``LONG_SENTENCE`` words is a run of its own.)  Any repeated passage of about twice ``RUN_WORDS``
words is therefore covered by runs that lie inside it, wherever it starts.  All runs are hashed and
counted over the whole corpus; sentences inside a repeated run go, except at its first occurrence.

The first occurrence is the one with the least id, then the earliest in the text.  Words are
compared without case and punctuation.

Defined results: a NULL text stays NULL; rows that repeat an id and its text are one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import short_lived_shuffles
from lakeshore.session import materialize

RUN_WORDS = 25
LONG_SENTENCE = 50
#: A sentence with its closing marks and white space; together all matches are the whole text.
SENTENCE = re.compile(r"[^.!?\n]+[.!?\s]*|[.!?\n][.!?\s]*")
WORD = re.compile(r"\w+")


def sentence_runs(text: str | None) -> Iterator[tuple[int, int, int]]:
    """Start, end and 64-bit hash of every run of sentences."""
    places, words, hashes = [], [], []
    for match in SENTENCE.finditer(text or ""):
        if found := WORD.findall(match[0].lower()):
            places.append(match.span())
            words.append(len(found))
            hashes.append(xxhash.xxh3_128_digest(" ".join(found).encode("utf-8", "replace")))

    def enough(first: int, end: int, total: int) -> bool:
        return total >= LONG_SENTENCE or (end - first >= 2 and total >= RUN_WORDS)

    runs, end, total = set(), 0, 0
    for first in range(len(places)):  # the shortest run that starts here
        while end < len(places) and not enough(first, end, total):
            total += words[end]
            end += 1
        if enough(first, end, total):
            runs.add((first, end))
        total -= words[first]
    first = total = 0
    for last in range(len(places)):  # the shortest run that ends here
        total += words[last]
        while first < last and enough(first + 1, last + 1, total - words[first]):
            total -= words[first]
            first += 1
        if enough(first, last + 1, total):
            runs.add((first, last + 1))
    for first, end in runs:
        hashed = xxhash.xxh3_64_intdigest(b"".join(hashes[first:end]))
        yield places[first][0], places[end - 1][1], hashed - (1 << 63)


def runs_column(text: str) -> Column:
    @F.pandas_udf("array<struct<start: int, end: int, hash: bigint>>")
    def runs(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "hash": h} for a, b, h in sentence_runs(text)]
                          for text in texts], dtype=object)

    return runs(text)


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the given (possibly overlapping) ranges."""
    kept, reached = [], 0
    for start, end in sorted(ranges):
        kept.append(text[reached:max(reached, start)])
        reached = max(reached, end)
    return "".join([*kept, text[reached:]])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All occurrences but the first of every repeated run: ``id``, ``version``, ``start``, ``end``.

    ``version`` is a hash of the text.  The runs are computed twice instead of stored: they
    outweigh the texts.
    """
    runs = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        F.explode(runs_column(text_col)).alias("run"))
            .select("id", "version", "run.*"))
    # Both aggregates are stored before they are joined: Spark then knows their sizes and sends a small
    # one to all tasks or splits a hash that a large share of the runs has.
    with short_lived_shuffles(docs.sparkSession):
        repeated = materialize(runs.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"))
        found = materialize(runs.join(repeated, "hash"))
    place = F.struct("id", "version", "start")
    first = materialize(found.groupBy("hash").agg(F.min(place).alias("first")))
    return (found.join(first, "hash").filter(~place.eqNullSafe(F.col("first")))
            .select("id", "version", "start", "end").distinct())


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and ``removed_chars``."""
    cuts = (repeated_spans(docs, id_col, text_col).groupBy("id", "version")
            .agg(F.collect_list(F.struct("start", "end")).alias("_cuts")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([text if ranges is None else
                          without_ranges(text, [(r["start"], r["end"]) for r in ranges])
                          for text, ranges in zip(texts, cuts)], dtype=object)

    joined = docs.join(cuts, docs[id_col].eqNullSafe(cuts["id"])
                       & (F.xxhash64(docs[text_col]) == cuts["version"]), "left")
    columns = {c: docs[c] for c in docs.columns if c != "removed_chars"}
    text = cut(docs[text_col], cuts["_cuts"])
    return (joined.select(*columns.values(), text.alias("_clean"))
            .withColumn("removed_chars", F.coalesce(F.char_length(text_col) - F.char_length("_clean"), F.lit(0)))
            .withColumn(text_col, F.col("_clean")).drop("_clean"))
