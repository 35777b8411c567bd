"""Edge cases of validation, gold, reports and changes on rows built here."""

import datetime as dt
import functools
import math

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.changes import (ColumnExistsError, MergeConflictError, add_columns,
                                         delete_where, latest_per_key, merge_upsert, update_where)
from lakeshore.operators.profile import partition_profile
from lakeshore.operators.ranking import rank_desc, top_n_with_ties
from lakeshore.plans import gold, reports, silver
from lakeshore.sources.extracts import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA

D = dt.date
T = dt.datetime


def order(oid, cust="C1", prod="P1", qty=1, when=T(2024, 1, 1, 10), deliver=D(2024, 1, 3),
          amount=10.0, status="Completed"):
    return (oid, cust, prod, qty, when, deliver, amount, status, "orders_20240102_r00.csv", T(2024, 1, 2, 2))


def customer(cid, status="Active", email="a@b", first="Ann", last="Lee"):
    return (cid, first, last, email, status, "Town", D(2023, 1, 1), T(2024, 1, 1))


def product(pid, price=1.0, category="Books", name="Book"):
    return (pid, name, category, "Acme", price, 5, "Supplier, Ltd", D(2024, 1, 1))


def test_null_rule_quarantines_not_loses(spark):
    rows = [order("A", qty=None), order("B", deliver=None), order("C"), order("D", cust=None)]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    valid = silver.valid_orders(df).select("order_id").collect()
    bad = silver.quarantine_orders(df).select("order_id").collect()
    assert {r[0] for r in valid} == {"C"}
    assert {r[0] for r in bad} == {"A", "B", "D"}


def test_quarantine_is_distinct_silver_keeps_repeats(spark):
    rows = [order("A", qty=0), order("A", qty=0), order("B"), order("B")]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    assert silver.valid_orders(df).count() == 2
    assert silver.quarantine_orders(df).count() == 1


def test_status_case_price_zero_and_nan(spark):
    cust = spark.createDataFrame([customer("C1", "active"), customer("C2", " Active"),
                                  customer("C3", "Inactive"), customer("C4", email="x")], CUSTOMERS_SCHEMA)
    assert {r[0] for r in silver.valid_customers(cust).collect()} == {"C3", "C4"}
    prod = spark.createDataFrame([product("P1", 0.0), product("P2", float("nan")), product("P3", -1.0),
                                  product("P4", None), product("P5", 2.0, category=" ")], PRODUCTS_SCHEMA)
    assert {r[0] for r in silver.valid_products(prod).collect()} == {"P2", "P5"}


def test_delivery_date_counts_as_midnight(spark):
    rows = [order("SAME", when=T(2024, 1, 1, 10), deliver=D(2024, 1, 1)),
            order("MIDNIGHT", when=T(2024, 1, 1, 0), deliver=D(2024, 1, 1)),
            order("NEG_AMOUNT", amount=-5.0), order("NULL_AMOUNT", amount=None)]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    assert {r[0] for r in silver.valid_orders(df).collect()} == {"MIDNIGHT", "NEG_AMOUNT", "NULL_AMOUNT"}


def test_summaries_join_semantics(spark):
    orders = silver.valid_orders(spark.createDataFrame(
        [order("A", cust="C1", amount=10.0), order("B", cust="CX", amount=5.0)], ORDERS_SCHEMA))
    customers = spark.createDataFrame([customer("C1"), customer("C1")], CUSTOMERS_SCHEMA)
    daily = gold.daily_sales(orders).collect()
    assert daily[0]["total_orders"] == 2 and daily[0]["daily_revenue"] == 15.0
    summary = gold.customer_summary(orders, customers).collect()
    assert len(summary) == 1
    assert summary[0]["total_orders"] == 2 and summary[0]["total_spent"] == 20.0


def test_renamed_customer_gets_two_rows(spark):
    orders = silver.valid_orders(spark.createDataFrame([order("A", amount=1.005)], ORDERS_SCHEMA))
    customers = spark.createDataFrame([customer("C1", first="Ann"), customer("C1", first="Anna")],
                                      CUSTOMERS_SCHEMA)
    rows = gold.customer_summary(orders, customers).collect()
    assert sorted(r["first_name"] for r in rows) == ["Ann", "Anna"]
    assert all(r["total_orders"] == 1 for r in rows)


def test_all_null_amounts_and_empty_input(spark):
    orders = silver.valid_orders(spark.createDataFrame([order("A", amount=None)], ORDERS_SCHEMA))
    row = gold.daily_sales(orders).first()
    assert row["daily_revenue"] is None and row["total_orders"] == 1
    empty = silver.valid_orders(spark.createDataFrame([], ORDERS_SCHEMA))
    daily = gold.daily_sales(empty)
    assert reports.total_revenue(daily).first()[0] is None
    assert reports.total_orders(daily).first()[0] is None
    assert reports.count_rows(empty, "total_orders").first()[0] == 0


def test_above_average_is_strict(spark):
    daily = spark.createDataFrame([(D(2024, 1, d), float(v), 1) for d, v in [(1, 10), (2, 20), (3, 30)]],
                                  "order_date_only DATE, daily_revenue DOUBLE, total_orders BIGINT")
    assert [r[1] for r in reports.above_average_days(daily).collect()] == [30.0]
    ties = spark.createDataFrame([(D(2024, 1, d), 5.0, 1) for d in (1, 2)],
                                 "order_date_only DATE, daily_revenue DOUBLE, total_orders BIGINT")
    assert reports.above_average_days(ties).count() == 0


def test_rank_shares_and_gaps(spark):
    df = spark.createDataFrame([("a", 30.0), ("b", 30.0), ("c", 10.0), ("d", None), ("e", None)],
                               "name STRING, revenue DOUBLE")
    got = {r["name"]: r["r"] for r in rank_desc(df, "revenue", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4}


def test_rank_matches_brute_force_on_many_values(spark):
    import random
    rnd = random.Random(7)
    vals = [float(rnd.randint(0, 300)) for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id INT, v DOUBLE")
    got = {r["id"]: r["rank"] for r in rank_desc(df, "v", buckets=16).collect()}
    non_null = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        expect = (len(non_null) + 1) if v is None else 1 + sum(1 for w in non_null if w > v)
        assert got[i] == expect


def test_top_n_with_ties_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"p{i}", rnd.choice("abc"), float(rnd.randint(0, 20))) for i in range(400)]
    df = spark.createDataFrame(rows, "pid STRING, cat STRING, v DOUBLE")
    got = {(r["pid"], r["rank"]) for r in top_n_with_ties(df, "cat", "v", 3, salt_key="pid").collect()}
    expect = set()
    for pid, cat, v in rows:
        rank = 1 + sum(1 for _, c2, v2 in rows if c2 == cat and v2 > v)
        if rank <= 3:
            expect.add((pid, rank))
    assert got == expect


def test_update_and_delete_leave_null_status(spark):
    df = spark.createDataFrame([("A", "Pending"), ("B", None), ("C", "Cancelled"), ("D", "pending")],
                               "id STRING, status STRING")
    upd = update_where(df, {"status": F.lit("Completed")}, F.col("status") == "Pending")
    assert dict(upd.collect()) == {"A": "Completed", "B": None, "C": "Cancelled", "D": "pending"}
    kept = delete_where(upd, F.col("status") == "Cancelled")
    assert dict(kept.collect()) == {"A": "Completed", "B": None, "D": "pending"}


def test_merge_upsert_semantics(spark):
    target = spark.createDataFrame([("K1", 1.0), ("K1", 1.0), ("K2", 2.0), (None, 3.0)], "k STRING, v DOUBLE")
    source = spark.createDataFrame([("K1", None), ("K9", 9.0), ("K9", 9.5), (None, 7.0)], "k STRING, v DOUBLE")
    out = sorted(merge_upsert(target, source, ["k"]).collect(),
                 key=lambda r: (str(r[0]), str(r[1])))
    assert [tuple(r) for r in out] == [
        ("K1", None), ("K1", None), ("K2", 2.0), ("K9", 9.0), ("K9", 9.5), (None, 3.0), (None, 7.0)]


def test_merge_conflict_raises(spark):
    target = spark.createDataFrame([("K1", 1.0)], "k STRING, v DOUBLE")
    source = spark.createDataFrame([("K1", 2.0), ("K1", 3.0)], "k STRING, v DOUBLE")
    with pytest.raises(MergeConflictError):
        merge_upsert(target, source, ["k"])


def test_add_columns_rejects_existing(spark):
    df = spark.createDataFrame([(1,)], "a INT")
    from pyspark.sql import types as Ty
    out = add_columns(df, [("discount", Ty.DoubleType())])
    assert out.columns == ["a", "discount"] and out.first()["discount"] is None
    with pytest.raises(ColumnExistsError):
        add_columns(out, [("discount", Ty.DoubleType())])


def test_latest_per_key_null_ranks_lowest(spark):
    df = spark.createDataFrame([("A", 1, None), ("A", 1, 5.0), ("A", 0, 9.0), ("B", None, 1.0)],
                               "k STRING, ts INT, amount DOUBLE")
    got = {r["k"]: (r["ts"], r["amount"]) for r in latest_per_key(df, ["k"], ["ts", "amount"]).collect()}
    assert got == {"A": (1, 5.0), "B": (None, 1.0)}


def test_partition_profile_counts_non_empty(spark):
    df = spark.createDataFrame([(i,) for i in range(3)], "a INT").repartition(8)
    profile = partition_profile(df).collect()
    assert sum(r["rows"] for r in profile) == 3
    assert 1 <= len(profile) <= 3 < df.rdd.getNumPartitions() == 8


def test_nan_price_rows_compare_equal_in_quarantine(spark):
    rows = [product(None, float("nan")), product(None, float("nan"))]
    df = spark.createDataFrame(rows, PRODUCTS_SCHEMA)
    q = silver.quarantine_products(df).collect()
    assert len(q) == 1 and math.isnan(q[0]["unit_price"])


def test_next_timestamp_crosses_empty_months(spark):
    import random
    from lakeshore.operators.sequences import next_timestamp
    rnd = random.Random(11)
    stamps = {(k, T(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 300)))
              for k in ("a", "b", "c") for _ in range(40)}
    stamps |= {("lonely", T(2024, 1, 5)), ("lonely", T(2024, 9, 5))}
    df = spark.createDataFrame(sorted(stamps), "k STRING, ts TIMESTAMP_NTZ")
    got = {(r["k"], r["ts"]): r["nxt"] for r in next_timestamp(df, ["k"], "ts", "nxt").collect()}
    for k, t in stamps:
        later = [t2 for k2, t2 in stamps if k2 == k and t2 > t]
        assert got[(k, t)] == (min(later) if later else None)


def test_latest_prices_ties_nulls_and_unknown_products(spark):
    from lakeshore.plans.changes import latest_prices
    from lakeshore.sources.extracts import PRICE_CHANGES_SCHEMA
    products = spark.createDataFrame([product("P1", 5.0), product("P1", 5.0), product("P2", 7.0),
                                      product("P3", 9.0)], PRODUCTS_SCHEMA)
    changes = spark.createDataFrame([
        ("P1", 4.0, T(2024, 1, 1), "promotion"),
        ("P1", 3.0, T(2024, 2, 1), "clearance"),
        ("P1", 3.5, T(2024, 2, 1), "correction"),   # same time: the greater price wins
        ("P1", None, T(2024, 3, 1), None),          # NULL prices are ignored
        ("P2", None, T(2024, 1, 1), "seasonal"),
        ("PX", 1.0, T(2024, 1, 1), "promotion"),     # unknown product
    ], PRICE_CHANGES_SCHEMA)
    got = sorted((r["product_id"], r["unit_price"]) for r in latest_prices(products, changes).collect())
    assert got == [("P1", 3.5), ("P1", 3.5), ("P2", 7.0), ("P3", 9.0)]


def test_staged_order_updates_are_five_raised_rows(spark, sf_small):
    from lakeshore.plans.changes import stage_order_updates_job
    from lakeshore.sources.extracts import Extracts
    staged = stage_order_updates_job(spark, sf_small).collect()
    valid = silver.valid_orders(Extracts(spark, sf_small).orders)
    assert len(staged) == 5
    for r in staged:
        d = r.asDict()
        amount = d.pop("total_amount")
        cond = [F.col(k).eqNullSafe(v) for k, v in d.items()]
        match = valid.filter(functools.reduce(lambda a, b: a & b, cond))
        originals = [m["total_amount"] for m in match.collect()]
        assert any((a is None and amount is None) or (a is not None and abs(a + 500 - amount) < 1e-9)
                   for a in originals)
