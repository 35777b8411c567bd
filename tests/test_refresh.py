"""Changes that spread from one stored table to others.  Rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.changes import merge_upsert
from lakeshore.operators.medians import exact_median
from lakeshore.operators.partitions import rewrite_partitions
from lakeshore.operators.versions import version_diff
from lakeshore.plans import merchandising, redelivery, refresh
from lakeshore.plans.changes import ORDER_KEY, order_changes
from lakeshore.plans.gold import build_gold
from lakeshore.plans.pipeline import bronze_stage, silver_stage
from lakeshore.plans.replay import replay_customers
from lakeshore.plans.silver import (quarantine_customers, quarantine_orders, valid_customers, valid_orders,
                                    valid_products)
from lakeshore.session import data_files
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import AuditLog, Lakehouse
from lakeshore.store.versioned import VersionedTable


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_version_diff_turns_old_into_new(spark):
    schema = "k STRING, v DOUBLE, w STRING"
    old = spark.createDataFrame([("a", 1.0, None)] * 3 + [("b", float("nan"), "x"), ("c", 2.0, "y"), (None, 1.0, "z")], schema)
    new = spark.createDataFrame([("a", 1.0, None)] + [("b", float("nan"), "x"), ("c", 3.0, "y"), ("d", 4.0, "y")], schema)
    got = {(r.k, r.v, r.change_type, r.copies) for r in version_diff(old, new, ["k"]).collect()}
    assert got == {("a", 1.0, "update_preimage", 2), ("c", 2.0, "update_preimage", 1), ("c", 3.0, "update_postimage", 1),
                   ("d", 4.0, "insert", 1), (None, 1.0, "delete", 1)}
    assert version_diff(old, old, ["k"]).isEmpty()
    plan = version_diff(old, new, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # the rows of both versions travel once


def test_gold_stays_when_no_column_it_is_computed_from_changed(spark, sf_small):
    src, lake = Extracts(spark, sf_small), Lakehouse.fresh(spark)
    orders = VersionedTable(lake, "silver", "orders", keys=ORDER_KEY)
    orders.write(valid_orders(src.orders), "WRITE")
    lake.overwrite("silver", "customers", valid_customers(src.customers))
    lake.overwrite("silver", "products", valid_products(src.products))
    for name, table in build_gold(orders.read(), lake.table("silver", "customers"), lake.table("silver", "products")).items():
        lake.overwrite("gold", name, table)
    files = {name: data_files(spark, lake.path("gold", name)) for name in refresh.GOLD_KEYS}
    orders.write(orders.read().withColumn("order_status", F.lit("Archived")), "UPDATE")
    report = refresh.refresh_gold(lake, AuditLog(lake), orders, 0)
    assert files == {name: data_files(spark, lake.path("gold", name)) for name in refresh.GOLD_KEYS}
    assert report.filter("orders_before != orders_after").isEmpty() and not report.isEmpty()


def test_refreshed_gold_equals_a_rebuild(spark, sf_small):
    src, lake = Extracts(spark, sf_small), Lakehouse.fresh(spark)
    orders = VersionedTable(lake, "silver", "orders", keys=ORDER_KEY)
    orders.write(valid_orders(src.orders), "WRITE")
    lake.overwrite("silver", "customers", valid_customers(src.customers))
    lake.overwrite("silver", "products", valid_products(src.products))

    def rebuilt():
        return build_gold(orders.read(), lake.table("silver", "customers"), lake.table("silver", "products"))

    for name, table in rebuilt().items():
        lake.overwrite("gold", name, table)
    # A few changes only, and a day that loses all its orders.
    changes = order_changes(src.order_updates, orders.read().columns, per_batch=False).limit(20)
    last_day = orders.read().select(F.max("order_date_only")).scalar()
    orders.write(merge_upsert(orders.read(), changes, ORDER_KEY).filter(F.col("order_date_only") != last_day), "MERGE")

    def money(table):
        return table.select(*[F.round(c, 1).alias(c) if t == "double" else c for c, t in table.dtypes])

    for since in (0, 0, 1):  # also repeated, and without new changes
        report = refresh.refresh_gold(lake, AuditLog(lake), orders, since)
        for name, table in rebuilt().items():
            assert same_rows(money(lake.table("gold", name)), money(table)), name
    assert report.filter("orders_before != orders_after").isEmpty()


@pytest.mark.parametrize("stop", [None, "silver", "quarantine"])
def test_replay_adds_no_customer_twice(spark, stop):
    schema = "customer_id STRING, email STRING, customer_status STRING"
    customers = spark.createDataFrame(
        [("C1", "a@x", "Active"), ("C2", "b@x", " active"), ("C2", "b@x", "ACTIVE "), ("C3", "c@x", "inactive"),
         ("C4", None, "active"), (None, "d@x", "active"), ("C5", "e@x", "Suspended"), ("C6", "f@x", None),
         ("C7", "g@x", "\tActive")], schema)
    lake = Lakehouse.fresh(spark)

    def tables():
        return VersionedTable(lake, "silver", "customers"), VersionedTable(lake, "quarantine", "customers")

    silver, quarantine = tables()
    silver.write(valid_customers(customers), "WRITE")
    quarantine.write(quarantine_customers(customers), "WRITE")
    if stop:  # the named table's step fails before its commit
        table = silver if stop == "silver" else quarantine
        table._commit = lambda rows: 1 / 0
        with pytest.raises(ZeroDivisionError):
            replay_customers(silver, quarantine)
    returned = replay_customers(*tables())
    expected = [("C2", "Active"), ("C2", "Active"), ("C3", "Inactive")]
    assert sorted((r.customer_id, r.customer_status) for r in returned.collect()) == expected
    assert replay_customers(*tables()).isEmpty()
    silver, quarantine = tables()
    assert sorted(r.customer_id for r in silver.read().collect()) == ["C1", "C2", "C2", "C3"]
    assert silver.row_count() == 4 and silver.detail().first().num_files >= 2
    assert {(r.customer_id, r.customer_status) for r in quarantine.read().collect()} == {
        ("C4", "active"), (None, "active"), ("C5", "Suspended"), ("C6", None), ("C7", "\tActive")}


def test_rewrite_keeps_rows_without_a_partition_value(spark):
    lake = Lakehouse.fresh(spark)
    schema = "k STRING, v INT, part STRING"
    lake.overwrite("silver", "t", spark.createDataFrame(
        [("a", 1, None), ("b", 2, None), ("c", 3, "it's"), ("d", 4, "x")], schema), partition_by=["part"])
    changes = spark.createDataFrame([("e", 5, None), ("c", 6, "x")], schema)
    rewrite_partitions(lake, "silver", "t", changes, ["k"], ["part"])
    assert {tuple(r) for r in lake.table("silver", "t").select("k", "v", "part").collect()} == {
        ("a", 1, None), ("b", 2, None), ("e", 5, None), ("c", 6, "x"), ("d", 4, "x")}


def test_bronze_keeps_columns_beyond_the_declared_ones(spark, sf_small, tmp_path):
    for name in ("customers_raw", "products_raw", "orders_raw"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet").limit(50).withColumn("channel", F.lit("web"))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    lake = Lakehouse.fresh(spark)
    bronze_stage(lake, AuditLog(lake), Extracts(spark, str(tmp_path)))
    silver_stage(lake, AuditLog(lake))
    bronze = lake.table("bronze", "orders")
    assert bronze.columns[-3:] == ["channel", "ingestion_timestamp", "source_file"]
    assert bronze.filter("channel = 'web'").count() == 50
    assert "channel" not in lake.table("silver", "customers").columns


def test_large_baskets_are_split_without_changing_the_pairs(spark, sf_small):
    orders = valid_orders(Extracts(spark, sf_small).orders)
    everyone = merchandising.frequently_bought_together(orders, guest_account="nobody")
    assert everyone.count() > 50
    assert same_rows(everyone, merchandising.frequently_bought_together(orders, guest_account="nobody", part=2))


def test_redelivered_files_replace_their_rows_in_every_layer(spark, sf_small):
    """A file with corrected amounts, one that is empty now; repeating the delivery changes nothing."""
    src, lake = Extracts(spark, sf_small), Lakehouse.fresh(spark)
    layers = redelivery.OrderLayers(lake)
    built_from = layers.load(src.orders)
    lake.overwrite("silver", "customers", valid_customers(src.customers))
    lake.overwrite("silver", "products", valid_products(src.products))

    def rebuilt(orders):
        return build_gold(orders, lake.table("silver", "customers"), lake.table("silver", "products"))

    for name, table in rebuilt(layers.silver.read()).items():
        lake.overwrite("gold", name, table)
    names = [r[0] for r in src.orders.groupBy("extract_file").count().orderBy(F.desc("count"), "extract_file").limit(2).collect()]
    files = spark.createDataFrame([(n,) for n in names], "extract_file STRING")
    again = src.orders.filter(F.col("extract_file") == names[0]).withColumn("total_amount", F.lit(5.0))
    expected = src.orders.filter(~F.col("extract_file").isin(names)).unionByName(again)
    for _ in range(2):
        report = {r.extract_file: r for r in redelivery.replace_redelivered_files(layers, files, again, built_from).collect()}
        assert same_rows(layers.bronze.read().select(*src.orders.columns), expected)
        assert same_rows(layers.silver.read(), valid_orders(expected))
        assert same_rows(layers.quarantine.read(), quarantine_orders(expected))
        for name, table in rebuilt(valid_orders(expected)).items():
            cents = [F.round(c, 2).alias(c) if t == "double" else c for c, t in table.dtypes]
            assert same_rows(lake.table("gold", name).select(*cents), table.select(*cents)), name
    assert report[names[1]].bronze_after == report[names[1]].silver_after == 0 and report[names[1]].revenue_after is None
    assert report[names[0]].revenue_after == 5.0 * report[names[0]].silver_after
    assert same_rows(layers.silver.read(built_from), valid_orders(src.orders))


def test_exact_median_of_even_odd_and_tied_groups(spark):
    groups = {"a": [1, 2, 3, 40], "b": [7], "c": [5, 5, 5, 100, 100], "d": [0, 1000], "e": [-30, -3, 0, None]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k STRING, v INT")
    got = dict(exact_median(rows, ["k"], "v", width=10).collect())
    assert got == {"a": 2.5, "b": 7.0, "c": 5.0, "d": 500.0, "e": -3.0}
