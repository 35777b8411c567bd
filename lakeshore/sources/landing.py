"""Landing checks: which extracts arrived, and how big they are, before loading."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import path_exists
from lakeshore.sources.extracts import Dataset, Extracts


class MissingExtractError(FileNotFoundError):
    """An expected extract is not in the landing folder."""


def extract_available(src: Extracts, dataset: Dataset) -> bool:
    """True when the extract exists and holds at least one row.

    A damaged, zero-byte or header-only file is not available; reading stops at the
    first row.
    """
    path = src.path(dataset)
    if not path_exists(src.spark, path):
        return False
    try:
        return not src.read(dataset).isEmpty()
    except (PySparkException, Py4JJavaError):
        return False


def landing_manifest(src: Extracts, datasets: tuple[Dataset, ...]) -> DataFrame:
    """One row per expected dataset with its availability; never fails."""
    rows = [(d.name, extract_available(src, d)) for d in datasets]
    return src.spark.createDataFrame(rows, "dataset STRING, available BOOLEAN")


def require_extracts(src: Extracts, datasets: tuple[Dataset, ...]) -> None:
    missing = [d.table for d in datasets if not path_exists(src.spark, src.path(d))]
    if missing:
        raise MissingExtractError(f"missing extracts: {', '.join(missing)}")


def landing_report(src: Extracts, datasets: tuple[Dataset, ...]) -> DataFrame:
    """dataset, row_count, column_count, status per extract, as one union of counts.

    Raises before anything is computed when an extract is missing.  Status is
    always SUCCESS: landing only profiles.
    """
    require_extracts(src, datasets)
    parts = []
    for d in datasets:
        df = src.read(d)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(d.name).alias("dataset"), "row_count",
            F.lit(len(src.source(d).columns)).cast("bigint").alias("column_count"),
            F.lit("SUCCESS").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def add_lineage(df: DataFrame, load_time=None, source_file=None) -> DataFrame:
    """Append ``ingestion_timestamp`` and ``source_file`` (the bare file name read).

    The file name comes from each row's own file, so a folder of many files
    keeps per-row lineage; pass ``source_file`` to name it from a column.
    """
    ts = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    name = F.col("_metadata.file_name") if source_file is None else source_file
    return df.withColumns({"ingestion_timestamp": ts, "source_file": name})


