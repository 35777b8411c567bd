"""From raw documents to training batches: filter, de-duplicate, decontaminate, pack.

Each stage is a function ``(spark, docs, source_dir) -> DataFrame`` over what the stage before it
kept.  ``run`` stores every stage's result as Parquet in the shared folder and reads it back, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontamination, exact_dedup, near_dedup, packing, quality
from lakeshore.llm.queries import table, train_quality
from lakeshore.session import shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier takes for junk."""
    model = train_quality(spark, source_dir)
    return docs.filter(quality.quality_column(spark, model) >= quality.KEEP_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain test questions or answers."""
    # Whole rows travel as one column, so that none of theirs can clash with the search's.
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontamination.with_overlaps(rows, table(spark, source_dir, "benchmark"))
    return found.filter(~decontamination.is_contaminated()).select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the remaining documents in padded batches."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_texts", drop_benchmark_texts),
    ("batches", pack_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``; returns the batches."""
    docs = table(spark, source_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
