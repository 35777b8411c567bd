"""Benchmark decontamination: find test questions and answers inside training documents.

A document and an item overlap where ``window`` consecutive words of the item (or all words of a
shorter item) occur in the document.  Words are runs of digits, letters and non-ASCII characters
with A-Z lower-cased.

One Aho-Corasick automaton scans each normalised text once.  It does not hold every window, which
would store each word ``window`` times: it holds aligned pieces of about half a window, one of which
lies inside any window wherever that starts.  Each hit is then extended word by word in both
directions against the item, and counts if at least a window agrees.  Word numbers lead back to the
offsets of the original text.

Defined results: a NULL text has no words; items without words match nothing; documents without
words are clean; the runs of an item without an id count like any other and have a NULL item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import materialize

WORD = rb"[0-9a-z\x80-\xff]+"
#: Maps bytes to their normal form: A-Z lower-cased, everything that is no word character to a space.
NORMAL = bytes(b if re.fullmatch(WORD, bytes([b])) else 32 for b in bytes(range(256)).lower())
#: A document counts as contaminated if at least one word in so many is part of an item.
ONE_WORD_IN = 20
#: Bytes of benchmark text in one automaton; a larger benchmark is scanned for in several passes.
BLOCK_BYTES = 4 << 20


def normal_words(text: str | None) -> list[str]:
    # Only the plain space separates: a no-break space is a word character like all non-ASCII ones.
    spaced = (text or "").encode("utf-8", "replace").translate(NORMAL).decode()
    return [word for word in spaced.split(" ") if word]


@dataclass
class Benchmark:
    """The items of a benchmark and the automaton over their pieces (built once per process)."""
    items: list[tuple[str | None, str]]  #: id and text
    window: int = 13

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window}

    @cached_property
    def item_words(self) -> list[list[str]]:
        return [normal_words(text) for _, text in self.items]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        places = defaultdict(list)
        piece = (self.window + 1) // 2
        for item, words in enumerate(self.item_words):
            if len(words) < self.window:
                starts, length = ([0] if words else []), len(words)
            else:
                starts, length = range(0, len(words) - piece + 1, piece), piece
            for start in starts:
                places[tuple(words[start:start + length])].append((item, start))
        if not places:
            return None
        automaton = ahocorasick.Automaton()
        for words, found in places.items():
            automaton.add_word(f" {' '.join(words)} ", (len(words), found))
        automaton.make_automaton()
        return automaton

    def overlaps(self, words: list[str]) -> list[tuple[int, int, str | None]]:
        """Maximal runs of document words that an item shares: first word, end, item id."""
        if self.automaton is None or not words:
            return []
        text = f" {' '.join(words)} "
        found, seen_chars, seen_words = set(), 0, 0
        for last, (length, places) in self.automaton.iter(text):
            seen_words += text.count(" ", seen_chars, last)
            seen_chars = last
            start = seen_words - length  # spaces before the closing one, less the words between
            for item, at in places:
                wanted = self.item_words[item]
                left = right = 0
                while min(start, at) > left and words[start - left - 1] == wanted[at - left - 1]:
                    left += 1
                end, item_end = start + length, at + length
                while (end + right < len(words) and item_end + right < len(wanted)
                       and words[end + right] == wanted[item_end + right]):
                    right += 1
                if left + length + right >= min(self.window, len(wanted)):
                    found.add((start - left, end + right, self.items[item][0]))
        return sorted(found, key=lambda run: (run[0], run[1], run[2] or ""))


def benchmark_blocks(items: DataFrame, id_col: str, text_col: str, window: int,
                     block_bytes: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size, one at a time on the driver."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), text_col).dropna(subset=[text_col]).distinct()
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield Benchmark(block, window)
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield Benchmark(block, window)


def _scan(spark: SparkSession, benchmark: Benchmark, text: str) -> Column:
    shared = spark.sparkContext.broadcast(benchmark)

    @F.pandas_udf("n_words BIGINT, runs ARRAY<STRUCT<first: BIGINT, end: BIGINT, item: STRING>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = normal_words(text)
            rows.append((len(words), [{"first": a, "end": b, "item": item}
                                      for a, b, item in shared.value.overlaps(words)]))
        return pd.DataFrame(rows, columns=["n_words", "runs"])

    return scan(text)


def with_overlaps(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``overlap``: the number of words and the runs shared with items.

    The documents are scanned once per block of the benchmark; test sets nearly always fit into one.
    """
    found = None
    for benchmark in benchmark_blocks(items, item_id_col, item_text_col, window, block_bytes):
        scan = _scan(docs.sparkSession, benchmark, text_col)
        if found is None:
            found = docs.withColumn("overlap", scan)
        else:
            found = materialize(found).withColumn("_more", scan).withColumn("overlap", F.struct(
                F.col("overlap.n_words").alias("n_words"),
                F.concat("overlap.runs", "_more.runs").alias("runs"))).drop("_more")
    return found


def hit_words(overlap: str = "overlap") -> Column:
    """The number of document words inside any shared run; runs may overlap."""
    merged = F.aggregate(
        F.array_sort(f"{overlap}.runs"),
        F.struct(F.lit(0).cast("bigint").alias("count"), F.lit(0).cast("bigint").alias("reached")),
        lambda sum_, run: F.struct(
            (sum_["count"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["first"], sum_["reached"]))).alias("count"),
            F.greatest(sum_["reached"], run["end"]).alias("reached")))
    return merged["count"]


def is_contaminated(overlap: str = "overlap", one_word_in: int = ONE_WORD_IN) -> Column:
    """Whether shared runs cover at least one word in ``one_word_in`` of the document."""
    hits = hit_words(overlap)
    return (hits > 0) & (one_word_in * hits >= F.col(f"{overlap}.n_words"))


def text_spans(text: str, runs: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Runs of word numbers as character offsets of the original text."""
    places = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    return [(places[first][0], places[end - 1][1], item) for first, end, item in runs]

