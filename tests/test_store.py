"""Lakehouse tables, views, appends and the small table utilities."""

import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.__main__ import main
from lakeshore.operators.profile import cached_count, repartition_table, table_preview
from lakeshore.store.lakehouse import AuditLog, Lakehouse
from lakeshore.store.versioned import VersionedTable


def test_overwrite_append_view_and_listing(spark):
    lake = Lakehouse.fresh(spark)
    rows = lake.overwrite("gold", "t", spark.range(5).withColumn("v", F.col("id") * 2))
    assert rows == 5
    lake.overwrite("gold", "t", spark.range(3).withColumn("v", F.lit(1)))
    assert lake.table("gold", "t").count() == 3
    lake.append("sandbox", "log", spark.createDataFrame([(1, "a")], "n INT, s STRING"))
    lake.append("sandbox", "log", spark.createDataFrame([(2, "b")], "n INT, s STRING"))
    assert sorted(r["n"] for r in lake.table("sandbox", "log").collect()) == [1, 2]
    lake.create_view("gold", "vw_t", "SELECT * FROM {gold}.t WHERE v = 1")
    assert lake.table("gold", "vw_t").count() == 3
    lake.overwrite("gold", "t", spark.range(4).withColumn("v", F.lit(1)))
    assert lake.table("gold", "vw_t").count() == 4  # the view follows the rebuilt table
    assert lake.tables() == [("gold", "t"), ("sandbox", "log")]


def test_audit_rows_are_appended_and_listed_newest_first(spark):
    lake = Lakehouse.fresh(spark)
    audit = AuditLog(lake)
    audit.record("Bronze Ingestion", "customers", 3)
    audit.record("Bronze Ingestion", "orders", 7)
    trail = audit.trail().collect()
    assert [r["dataset_name"] for r in trail] == ["orders", "customers"]
    assert audit.appended().count() == 2 and trail[0]["status"] == "SUCCESS"


def test_preview_cache_and_repartition(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    assert [r["id"] for r in table_preview(df, 3, ["id"]).collect()] == [0, 1, 2]
    assert table_preview(df, 10).count() == 10
    assert cached_count(df) == 100 and not df.is_cached
    spread, n = repartition_table(df, 8)
    assert n == 8 and spread.count() == 100


def test_command_line_pipeline(spark, sf_small, capsys):
    main(["pipeline", "--extracts", sf_small])
    out = capsys.readouterr().out
    assert "Gold Analytics" in out and "lakehouse:" in out


def test_a_later_session_appends_to_stored_tables(spark, tmp_path):
    """A second prefix stands for a session whose catalog does not know the tables."""
    for prefix in ("first_", "second_"):
        AuditLog(Lakehouse(spark, str(tmp_path), prefix)).record("Load", "orders", 1)
    trail = AuditLog(Lakehouse(spark, str(tmp_path), "second_")).trail().collect()
    assert len(trail) == 2
    assert all(abs(r.load_timestamp.timestamp() - time.time()) < 600 for r in trail)


def test_columns_and_change_sets_in_turn(spark, tmp_path):
    table = VersionedTable(Lakehouse(spark, str(tmp_path), "turns_"), "silver", "t", keys=["k"])
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"), "WRITE")
    table.add_columns([("x", T.IntegerType())])
    table.apply_change_sets(spark.createDataFrame([(2, "c", 5, 1)], "k INT, v STRING, x INT, seq INT"), "seq")
    table.add_columns([("y", T.IntegerType())])
    table.apply_change_sets(spark.createDataFrame([(3, "d", 6, 7, 2)], "k INT, v STRING, x INT, y INT, seq INT"), "seq")
    versions = [sorted(tuple(r) for r in table.read(v).collect()) for v in range(5)]
    assert versions == [[(1, "a"), (2, "b")], [(1, "a", None), (2, "b", None)], [(1, "a", None), (2, "c", 5)],
                        [(1, "a", None, None), (2, "c", 5, None)],
                        [(1, "a", None, None), (2, "c", 5, None), (3, "d", 6, 7)]]
    assert [r.row_count for r in table.history().collect()] == [3, 2, 2, 2, 2]


def test_detail_counts_only_files_that_are_read(spark, tmp_path):
    table = VersionedTable(Lakehouse(spark, str(tmp_path), "files_"), "silver", "t", keys=["k"])
    row = spark.createDataFrame([(1, "a")], "k INT, v STRING").coalesce(1)
    table.write(row, "WRITE")
    table.apply_change_sets(row.selectExpr("k", "'b' AS v", "1 AS seq"), "seq")
    changed = table.detail().first().num_files
    table.compact()
    assert changed >= 2 and table.detail().first().num_files == len(
        list((tmp_path / "silver/t/versions/0000000002").glob("part-*")))


def test_only_replaced_and_new_rows_differ_after_a_replacement(spark, tmp_path):
    table = VersionedTable(Lakehouse(spark, str(tmp_path), "differing_"), "silver", "t", keys=["k"])
    table.write(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k INT, file STRING"), "WRITE")
    for new in (4, 5):
        table.replace(spark.createDataFrame([(new, "b")], "k INT, file STRING"), spark.createDataFrame([("b",)], "file STRING"))
    found = [[sorted(r.k for r in side.collect()) for side in table.differing_rows(since)] for since in (1, 0)]
    assert found == [[[4], [5]], [[1, 2, 3], [1, 3, 5]]]


def test_changes_of_an_empty_table_are_read_without_a_join(spark, tmp_path):
    table = VersionedTable(Lakehouse(spark, str(tmp_path), "empty_"), "silver", "t", keys=["k"])
    table.write(spark.createDataFrame([], "k INT, v STRING"), "CREATE")
    table.apply_change_sets(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (2, "c", 2)], "k INT, v STRING, seq INT"), "seq")
    rows = table.read()
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "a"), (2, "c")]
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
