"""Ready-made jobs ``(spark, source_dir) -> DataFrame`` over the corpus tables in ``source_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (decontamination, exact_dedup, language_id, line_quality, near_dedup, packing, quality,
                           secret_scan, sharding, span_dedup, toxicity)
from lakeshore.llm.sample import labelled_sample


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from 0 to ``folds`` - 1, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def word_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; fold 1 of 3 is held out from training."""
    docs = table(spark, source_dir, "documents")
    sample = labelled_sample(docs, docs.filter(fold(3) != 1), "lang")
    found = language_id.language_column(spark, language_id.train(sample))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def train_quality(spark: SparkSession, source_dir: str) -> quality.QualityModel:
    """The quality classifier fitted to the labelled documents outside fold 0 of 5."""
    labels = table(spark, source_dir, "labels").filter(fold(5) != 0)
    return quality.train(labelled_sample(table(spark, source_dir, "documents"), labels, "quality"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document; fold 0 of 5 is held out from training."""
    score = quality.quality_column(spark, train_quality(spark, source_dir))
    return (table(spark, source_dir, "documents")
            .select("doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int")))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays in its place."""
    return exact_dedup.duplicate_marks(table(spark, source_dir, "documents"))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes, copies next to each other."""
    docs = table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.content_key("text", "doc_id").alias("key"))
    return sharding.histogram_sort(docs, "key", "size", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document consists of test questions and answers, and of which."""
    found = decontamination.with_overlaps(table(spark, source_dir, "documents").select("doc_id", "text"),
                                          table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct("overlap.runs.item")))
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"),
        decontamination.hit_words().alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credentials in every document: counts of the fixed patterns, and all places."""
    found = table(spark, source_dir, "documents").select(
        "doc_id", secret_scan.secrets_column("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    def places(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != secret_scan.NAMED)
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(places(base), 256).alias("base_sha256"),
                        places("found").alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; fold 1 of 3 is held out from training."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = toxicity.train(labelled_sample(docs, labels.filter(fold(3) != 1), "toxic"))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"),
                        toxicity.toxicity_column(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int")))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stands for its class of near copies."""
    classes = near_dedup.near_duplicate_classes(table(spark, source_dir, "documents"))
    leaders = near_dedup.class_leaders(classes)
    return classes.join(leaders, "class").select(
        F.col("id").alias("doc_id"), F.col("keep.id").alias("class_id"), "class_size",
        F.col("id").eqNullSafe(F.col("keep.id")).alias("kept"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document already has."""
    return span_dedup.drop_repeated_spans(table(spark, source_dir, "documents").select("doc_id", "text"))


def packed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in padded batches of a fixed token budget."""
    return packing.pack(table(spark, source_dir, "documents"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts of words, symbols and repetitions, and whether it passes the rules."""
    return line_quality.line_quality(table(spark, source_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_words")
