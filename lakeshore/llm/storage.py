"""Disk space of jobs that run in many rounds."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import shared_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONSTRAINTS = "spark.sql.constraintPropagation.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of every query once it has ended.

    By default they stay until the driver's JVM collects garbage, so a job that stores each round's
    result would fill the executors' disks with the files of all rounds before it.
    """
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


@contextmanager
def no_constraints(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark infers no filters from what it knows of a table's rows.

    A checkpoint keeps such knowledge (``a != b``) under its column ids.  When a later round joins
    the table with a union of itself, the ids may differ, and planning fails with "key not found".
    """
    before = spark.conf.get(CONSTRAINTS)
    spark.conf.set(CONSTRAINTS, "false")
    try:
        yield
    finally:
        spark.conf.set(CONSTRAINTS, before)


@contextmanager
def stored(table: DataFrame) -> Iterator[DataFrame]:
    """``table`` as compressed columns in the shared folder, deleted at the end of the block.

    For texts that many rounds read: a checkpoint would hold them uncompressed.
    """
    spark = table.sparkSession
    folder = f"{shared_dir(spark)}/corpus_rounds/{uuid.uuid4().hex}"
    table.write.option("compression", "zstd").parquet(folder)
    try:
        yield spark.read.parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
