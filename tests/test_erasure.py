"""Erasing customers from all layers and versions."""

from pyspark.sql import functions as F

from lakeshore.plans import erasure
from lakeshore.plans.gold import daily_sales
from lakeshore.plans.pipeline import medallion_pipeline, silver_orders_table
from lakeshore.session import data_files, materialize
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse


def test_no_file_keeps_an_erased_id_even_after_a_stop(spark, sf_small):
    src, lake = Extracts(spark, sf_small), Lakehouse.fresh(spark)
    medallion_pipeline(lake, src)
    orders = silver_orders_table(lake)
    orders.write(orders.read().filter("quantity > 1"), "DELETE")  # a second version with the same customers
    rows_before, sales_before = orders.read(0).count(), materialize(daily_sales(orders.read(0)))
    ids = [r[0] for r in src.orders.join(src.customers.select("customer_id"), "customer_id", "left_semi")
           .groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(3).collect()]
    requests = spark.createDataFrame([(i,) for i in ids] + [(None,)], "customer_id STRING")

    # A run that stopped while it replaced the files of silver customers: half of them are gone.
    path = lake.path("silver", "customers")
    whole = materialize(lake.table("silver", "customers"))
    whole.write.parquet(f"{path}__staged")
    whole.limit(10).write.mode("overwrite").parquet(path)

    first = {(r.layer, r.table_name): r.erased_rows for r in erasure.erase_customers(lake, requests).collect()}
    assert len(first) == 7 and first["bronze", "orders"] > 0 and first["silver", "customers"] > 0
    kept = whole.filter(~F.coalesce(F.col("customer_id").isin(ids), F.lit(False)))
    assert lake.table("silver", "customers").exceptAll(kept).isEmpty() and kept.count() == spark.read.parquet(path).count()
    for file, _ in data_files(spark, lake.root):
        rows = spark.read.parquet(file)
        if "customer_id" in rows.columns:
            assert rows.filter(F.col("customer_id").isin(ids)).isEmpty(), file
    assert orders.read(0).count() == rows_before
    cents = [F.round(c, 2).alias(c) if t == "double" else c for c, t in sales_before.dtypes]
    assert daily_sales(orders.read(0)).select(*cents).exceptAll(sales_before.select(*cents)).isEmpty()
    assert erasure.erase_customers(lake, requests).filter("erased_rows != 0").isEmpty()
