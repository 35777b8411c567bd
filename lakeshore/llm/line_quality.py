"""Quality rules for web texts: short and repetitive texts, and lines that a whole host repeats.

Menus, notices and banners stand in many documents of one host.  Every line is hashed in a normalised
form (lower case, digits alike, single spaces), and the distinct documents with it are counted per
host.  Lines in more than ``MAX_SHARE`` of a host's documents are boilerplate, unless fewer than
``MIN_DOCS`` have them.  A document that loses more than ``MAX_LOST`` of its words with them is depleted.

Copies of a text count as one document: a page crawled twice says nothing about its lines.

Defined results: NULL texts have no words and fail; documents without a host form a host of their own;
rows that repeat are judged alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.numbered import doubled, number_words, split_words
from lakeshore.llm.text import slices
from lakeshore.session import materialize

#: Fewer words, or a greater percentage of words in repeated windows, fail a text by itself.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
WINDOW = 8
MAX_SHARE, MIN_DOCS, MAX_LOST = 0.05, 5, 0.7
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\v\f\r "
DIGITS = str.maketrans("123456789", "000000000")


def line_key(line: str) -> int | None:
    """The hash of a line's normalised form; None if it has no word."""
    words = line.lower().translate(DIGITS).split()
    return xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")) - 2 ** 63 if words else None


def repeated_windows(rows: list[list[bytes]]) -> np.ndarray:
    """For each row of words, how many lie in a window of eight that occurs again in the row."""
    words, starts = number_words(rows)
    row = np.repeat(np.arange(len(rows)), np.diff(starts, append=len(words)))
    names = words
    for width in (1, 2, 4):
        names = doubled(names, width)
    if not len(names):
        return np.zeros(len(rows), np.int64)
    window = pd.factorize(row[:len(names)] * (names.max() + 1) + names)[0]
    again = np.flatnonzero(np.bincount(window)[window] > 1)
    change = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + WINDOW, minlength=len(words) + 1)
    return np.bincount(row, np.cumsum(change[:-1]) > 0, len(rows)).astype(np.int64)


def text_marks(text: str) -> Column:
    """Counts that judge a text by itself, and the distinct ``lines`` with the words they hold.

    ``word_chars`` counts the characters of all words, ``n_dup_lines`` the lines equal to an earlier
    one, ``n_repeat_words`` the words inside windows of eight words that occur more than once.
    """

    @F.pandas_udf("n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
                  "lines ARRAY<STRUCT<line: BIGINT, words: BIGINT>>")
    def mark(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        parts = []
        for part in slices(texts):
            rows = [split_words(t) for t in texts[part]]
            parts.append(pd.DataFrame(
                [(len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), *_lines(text))
                 for text, words in zip(texts[part], rows)],
                columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "lines"])
                .assign(n_repeat_words=repeated_windows(rows)))
        found = pd.concat(parts) if parts else pd.DataFrame(columns=["n_words"])
        return found.reindex(columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])

    return mark(text)


def _lines(text: str) -> tuple[int, list[dict]]:
    """The lines equal to an earlier one, and the words under each line's hash."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    found: dict[int, int] = {}
    for line in lines:
        key = line_key(line)
        if key is not None:
            found[key] = found.get(key, 0) + len(split_words(line))
    return len(lines) - len(set(lines)), [{"line": key, "words": words} for key, words in found.items()]


def common_lines(marks: DataFrame, max_share: float = MAX_SHARE, min_docs: int = MIN_DOCS) -> DataFrame:
    """``host`` and ``line`` of the boilerplate; ``marks`` has ``host``, ``version`` and ``lines``."""
    docs = marks.select("host", "version").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("docs"))
    return (marks.select("host", "version", F.explode("lines.line").alias("line")).distinct()
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line"))
            .filter(F.col("with_line") >= min_docs)
            .join(docs.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
            .filter(F.col("with_line") > max_share * F.col("docs")).select("host", "line"))


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 max_share: float = MAX_SHARE, min_docs: int = MIN_DOCS, max_lost: float = MAX_LOST) -> DataFrame:
    """One row per document: ``id``, its counts, ``base_failed``, its ``common`` lines and ``kept``.

    ``common`` holds the hashes of its boilerplate lines and ``lost_words`` the words in them.
    """
    marks = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.xxhash64(text_col).alias("version"),
        text_marks(text_col).alias("marks")).select("id", "host", "version", "marks.*"))
    boilerplate = common_lines(marks, max_share, min_docs).toDF("_host", "_line")
    # Copies of a text on one host have the same lines, so they are looked up once.
    texts = marks.select("host", "version", F.explode("lines").alias("line")).select("host", "version", "line.*").distinct()
    lost = (texts.join(boilerplate, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")))
            .groupBy(F.col("host").alias("_host"), F.col("version").alias("_version"))
            .agg(F.sum("words").alias("lost_words"), F.collect_list("line").alias("common")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (marks.drop("lines")
            .join(lost, F.col("host").eqNullSafe(F.col("_host")) & (F.col("version") == F.col("_version")), "left")
            .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= max_lost * F.col("n_words")))
            .drop("_host", "_version"))


def without_lines(text: str, common: str) -> Column:
    """The text without the lines whose hashes the column ``common`` lists."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([
            text if text is None or drop is None or not len(drop) else _without(text, set(drop))
            for text, drop in zip(texts, keys)], dtype=object)

    return clean(text, common)


def _without(text: str, drop: set[int]) -> str:
    return "\n".join(line for line in text.split("\n") if line_key(line) not in drop)


def keep_good_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    **limits: float) -> DataFrame:
    """The documents that pass, whole rows, their texts without boilerplate lines."""
    verdicts = (line_quality(docs, id_col, text_col, host_col, **limits).filter("kept")
                .select("host", "version", "common").dropDuplicates(["host", "version"]))
    same = docs[host_col].eqNullSafe(verdicts["host"]) & (F.xxhash64(docs[text_col]) == verdicts["version"])
    return docs.join(verdicts, same).select(
        *[without_lines(docs[c], verdicts["common"]).alias(c) if c == text_col else docs[c] for c in docs.columns])
