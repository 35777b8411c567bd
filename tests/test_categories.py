"""Suggested categories and cleaned text.  Rows are made up for the tests where they are written out."""

from pyspark.sql import functions as F

from lakeshore.plans import categories
from lakeshore.plans.cleaning import clean_extract_values, clean_rows
from lakeshore.plans.pipeline import SCHEMAS, bronze_stage
from lakeshore.plans.silver import quarantine_products, valid_products
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import AuditLog, Lakehouse


def test_categories_of_hidden_products_are_found(spark, sf_large):
    """Take the category from a tenth of the products and compare the suggestions with it."""
    products = Extracts(spark, sf_large).products
    hidden = F.pmod(F.crc32("product_id"), F.lit(10)) == 3
    blank = products.withColumn("category", F.when(~F.coalesce(hidden, F.lit(False)), F.col("category")))
    got, check = categories.suggest_missing_categories(valid_products(blank), quarantine_products(blank))
    truth = valid_products(products).filter(hidden).select("product_id", F.lower("category").alias("truth")).distinct()
    right = got.join(truth, "product_id").agg(F.avg((F.lower("suggested_category") == F.col("truth")).cast("int"))).first()[0]
    assert right >= 0.9
    measured = check.first()
    assert measured.tested > 50 and measured.right >= 0.9 * measured.tested


def test_listed_products_keep_their_category_and_odd_names_get_one(spark):
    columns = "product_id STRING, product_name STRING, category STRING"
    valid = spark.createDataFrame([("a", "Red Kite 1", "toys"), ("b", "Blue Kite 2", "Toys"), ("c", "Old Kite", "Toys"),
                                   ("d", "Green Tea 5", "Grocery")], columns)
    missing = spark.createDataFrame([("a", "Black Tea", None), ("x", "Black Tea", None), ("y", None, None), ("z", "77", None),
                                     (None, "Black Tea", None), ("e", "Kite", "Toys")], columns)
    rows = {r.product_id: r for r in categories.suggest_missing_categories(valid, missing)[0].collect()}
    assert rows.keys() == {"a", "x", "y", "z"}
    assert rows["a"].suggested_category == "toys" and rows["x"].suggested_category == "Grocery"
    assert all(r.suggested_category in ("toys", "Toys", "Grocery") and 0 <= r.confidence <= 1 for r in rows.values())
    assert categories.suggest_missing_categories(valid.limit(0), missing)[0].isEmpty()


def test_cleaned_rows_reach_silver_and_stay_clean(spark, odd_dir):
    lake = Lakehouse.fresh(spark)
    audit, src = AuditLog(lake), Extracts(spark, odd_dir)
    bronze_stage(lake, audit, src)
    clean_extract_values(lake, audit)
    assert lake.table("bronze", "products").select(*SCHEMAS["products"].fieldNames()).exceptAll(src.products).isEmpty()
    for name, rows in (("customers", src.customers), ("products", src.products)):
        once = clean_rows(rows).select("after.*")
        assert clean_rows(once).filter("NOT before <=> after").isEmpty()
        stored = lake.table("silver", name).count()
        failing = lake.table("quarantine", name)
        assert stored + once.join(failing, [once[c].eqNullSafe(failing[c]) for c in once.columns], "left_semi").count() == once.count()
