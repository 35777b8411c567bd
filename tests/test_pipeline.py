"""The medallion run end to end: CSV input, reruns, audit counts and partition rewrites."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lakeshore.operators.partitions import rewrite_partitions
from lakeshore.plans import gold
from lakeshore.plans.pipeline import layer_inventory, medallion_pipeline
from lakeshore.plans.silver import valid_orders
from lakeshore.sources.extracts import ORDERS_SCHEMA, Extracts
from lakeshore.store.lakehouse import AuditLog, Lakehouse


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_rerun_replaces_tables_and_appends_audit_rows(spark, sf_small):
    lake = Lakehouse.fresh(spark)
    src = Extracts(spark, sf_small)
    first = medallion_pipeline(lake, src).collect()
    gold_before = {n: _sorted(lake.table("gold", n)) for n in gold.GOLD_TABLES}
    medallion_pipeline(lake, src)
    assert {n: _sorted(lake.table("gold", n)) for n in gold.GOLD_TABLES} == gold_before
    trail = AuditLog(lake).trail().collect()
    assert len(first) == 10 and len(trail) == 20
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in layer_inventory(lake).collect()}
    stages = {"Bronze Ingestion": "bronze", "Silver Transformation": "silver", "Gold Analytics": "gold"}
    for r in first:
        assert counts[(stages[r["pipeline_name"]], r["dataset_name"])] == r["row_count"]
    assert counts[("audit", "pipeline_audit")] == 20
    assert [r["pipeline_name"] for r in first] == ["Bronze Ingestion"] * 3 + ["Silver Transformation"] * 3 + ["Gold Analytics"] * 4


def test_changes_leave_gold_stale_and_a_rerun_discards_them(spark, sf_small):
    from lakeshore.plans.changes import complete_pending
    from lakeshore.plans.pipeline import silver_orders_table
    lake = Lakehouse.fresh(spark)
    src = Extracts(spark, sf_small)
    medallion_pipeline(lake, src)
    daily_before = _sorted(lake.table("gold", "daily_sales"))
    table = silver_orders_table(lake)
    original = _sorted(table.read())
    table.write(complete_pending(table.read()), "UPDATE")
    assert lake.table("silver", "orders").filter(F.col("order_status") == "Pending").count() == 0
    assert _sorted(lake.table("gold", "daily_sales")) == daily_before
    medallion_pipeline(lake, src)
    table = silver_orders_table(lake)
    assert _sorted(table.read()) == original
    assert [r["operation"] for r in table.history().collect()] == ["WRITE", "UPDATE", "WRITE"]
    assert _sorted(table.read(1)) != original


def test_attach_registers_a_stored_lakehouse(spark, sf_small):
    lake = Lakehouse.fresh(spark)
    medallion_pipeline(lake, Extracts(spark, sf_small))
    partitioned = spark.range(6).withColumn("m", F.col("id") % 3)
    lake.overwrite("sandbox", "parts", partitioned, partition_by=["m"])
    again = Lakehouse(spark, lake.root, prefix=lake.prefix + "again_")
    attached = again.attach()
    assert sorted(attached) == sorted(lake.tables())
    for layer, name in lake.tables():
        assert again.table(layer, name).count() == lake.table(layer, name).count(), (layer, name)


def _order(oid, month, amount=1.0):
    when = dt.datetime(2024, month, 5, 10)
    return (oid, "C1", "P1", 1, when, (when + dt.timedelta(days=1)).date(), amount, "Completed", "f", when)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(root, n)] = os.path.getmtime(os.path.join(root, n))
    return out


def test_rewrite_touches_only_changed_months(spark):
    lake = Lakehouse.fresh(spark)
    base = spark.createDataFrame([_order("A", 1), _order("B", 2), _order("C", 3)], ORDERS_SCHEMA)
    orders = valid_orders(base)
    lake.overwrite("silver", "orders", orders, partition_by=["order_year", "order_month"])
    root = lake.path("silver", "orders")
    march_before = {p: m for p, m in _files(root).items() if "order_month=3" in p}
    # A moves from January to February; a new order lands in April.
    change = valid_orders(spark.createDataFrame([_order("A", 2, 9.0), _order("D", 4)], ORDERS_SCHEMA))
    touched = rewrite_partitions(lake, "silver", "orders", change, ["order_id"], ["order_year", "order_month"])
    assert sorted(touched) == [(2024, 1), (2024, 2), (2024, 4)]
    rows = {r["order_id"]: (r["order_month"], r["total_amount"]) for r in lake.table("silver", "orders").collect()}
    assert rows == {"A": (2, 9.0), "B": (2, 1.0), "C": (3, 1.0), "D": (4, 1.0)}
    assert {p: m for p, m in _files(root).items() if "order_month=3" in p} == march_before
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {lake.qualified('silver', 'orders')}").collect()]
    assert "order_year=2024/order_month=1" not in parts
    later = Lakehouse(spark, lake.root, f"later_{lake.prefix}")
    later.attach()
    assert {r["order_id"] for r in later.table("silver", "orders").collect()} == set("ABCD")
    assert later.table("silver", "orders").count() == 4
