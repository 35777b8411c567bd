"""Exact de-duplication of documents by content hash, with a comparison of the bytes.

Texts are equal when they are identical after lower-casing the letters A-Z.  Documents are
grouped by the 128-bit hash of that normal form *and* by the normal form itself, so two texts
whose hashes collide land in different groups.  Copies fold together in the map-side part of
the aggregation: a group holding a third of the table reaches the reducers as one row per task.

Defined results: a NULL text counts as the empty text; a row whose id is NULL stays only if no
copy has an id; rows that repeat an id and its text are one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normal_form(text: str | Column) -> Column:
    """The text with A-Z lower-cased; NULL counts as empty.

    ``lower`` is much faster than ``translate`` and means the same for pure ASCII.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def duplicate_marks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: the copy that stays, the number of copies, and the text's SHA-256.

    Columns: ``<id_col>``, ``keep_id`` (the largest id among equal texts), ``group_size``,
    ``kept``, ``text_sha256``.
    """
    content = docs.select(F.col(id_col).alias("id"), normal_form(text_col).alias("content"))
    hashed = content.withColumn("content_hash", content_hash(F.col("content")))
    groups = (hashed.groupBy("content_hash", "content")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("content_hash", F.sha2("content", 256).alias("text_sha256"),
                      "keep_id", "group_size"))
    # A document finds its group by both hashes: the texts themselves travel once.
    members = hashed.select("id", "content_hash", F.sha2("content", 256).alias("text_sha256"))
    return (members.join(groups, ["content_hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The documents without their copies, whole rows, in one pass and one exchange."""
    content = normal_form(text_col)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # Comparing whole rows after the id makes the choice among rows of one id repeatable.
    order = F.struct(F.col(id_col), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    return (docs.groupBy(content_hash(content).alias("content_hash"), content.alias("content"))
            .agg(F.max_by(row, order).alias("kept"))
            .select("kept.*"))


#: What :func:`duplicate_marks` returns, over a table ``documents``.
DUPLICATE_MARKS_SQL = """
WITH normal AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents),
groups AS (
    SELECT content, max(doc_id) AS keep_id, count(*) AS group_size FROM normal GROUP BY content)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept,
       sha256(content) AS text_sha256
FROM normal JOIN groups USING (content)
"""
