"""Versioned tables: snapshots, metadata-only columns, change sets and resume."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.changes import ColumnExistsError, merge_upsert
from lakeshore.store.lakehouse import Lakehouse
from lakeshore.store.versioned import VersionedTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshots_history_and_time_travel(spark):
    table = VersionedTable(Lakehouse.fresh(spark), "silver", "t", keys=["k"])
    v0 = spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v INT")
    table.write(v0, "WRITE")
    table.write(v0.filter("k = 'a'"), "DELETE")
    table.add_columns([("discount", T.DoubleType())])
    hist = table.history().collect()
    assert [(r["version"], r["operation"], r["row_count"]) for r in hist] == [
        (2, "ADD COLUMNS", 1), (1, "DELETE", 1), (0, "WRITE", 2)]
    assert hist[0]["committed_at"] >= hist[1]["committed_at"] >= hist[2]["committed_at"]
    assert _rows(table.read(0)) == [("a", 1), ("b", 2)]
    assert table.read(0).columns == ["k", "v"]
    assert table.read().columns == ["k", "v", "discount"]
    with pytest.raises(ColumnExistsError):
        table.add_columns([("discount", T.DoubleType())])
    assert table.latest_version() == 2


def test_change_sets_equal_sequential_merges_and_resume(spark):
    base = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "k STRING, v INT")
    batches = {
        10: [("a", 10), ("d", 40)],
        11: [("d", 41), ("e", 50)],
        12: [("b", None), ("e", 51), ("f", 60)],
    }
    changes = spark.createDataFrame([(k, v, b) for b, rows in batches.items() for k, v in rows],
                                    "k STRING, v INT, batch BIGINT")
    table = VersionedTable(Lakehouse.fresh(spark), "silver", "t", keys=["k"])
    table.write(base, "WRITE")
    first = table.apply_change_sets(changes.filter("batch <= 11"), "batch")
    assert first == [1, 2]
    again = table.apply_change_sets(changes, "batch")  # a rerun: 10 and 11 are skipped
    assert again == [3]
    assert table.apply_change_sets(changes, "batch") == []
    expected = base
    for version, b in enumerate(sorted(batches), start=1):
        src = spark.createDataFrame(batches[b], "k STRING, v INT")
        expected = merge_upsert(expected, src, ["k"])
        assert _rows(table.read(version)) == _rows(expected)
    counts = {r["version"]: r["row_count"] for r in table.history().collect()}
    for version in range(4):
        assert counts[version] == table.read(version).count()
    assert table.detail().first()["num_files"] >= 2
    latest = _rows(table.read())
    assert table.compact() == 4
    assert _rows(table.read()) == latest and _rows(table.read(3)) == latest


def test_detail_reports_files_and_bytes(spark):
    table = VersionedTable(Lakehouse.fresh(spark), "silver", "t")
    table.write(spark.range(100).withColumn("x", F.col("id") * 2), "WRITE")
    row = table.detail().first()
    assert row["format"] == "parquet" and row["num_files"] >= 1 and row["size_in_bytes"] > 0
