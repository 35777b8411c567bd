"""CSV reading, the landing manifest and the landing report."""

import os
import tempfile

import pytest
from lakeshore.sources.extracts import DAILY_EXTRACTS, ORDERS, PRODUCTS, Extracts, unreadable_values
from lakeshore.sources.landing import MissingExtractError, landing_manifest, landing_report


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_manifest_reports_missing_empty_and_header_only(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    _write(folder, "customers_raw.csv", "")  # zero bytes
    _write(folder, "products_raw.csv", "product_id,product_name\n")  # header only
    src = Extracts(spark, folder, fmt="csv")
    got = dict(landing_manifest(src, DAILY_EXTRACTS).collect())
    assert got == {"customers": False, "products": False, "orders": False}
    _write(folder, "orders_raw.csv", "order_id,customer_id\nO1,C1\n")
    assert dict(landing_manifest(src, DAILY_EXTRACTS).collect())["orders"] is True


def test_landing_report_fails_on_missing_extract(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    _write(folder, "customers_raw.csv", "customer_id\nC1\n")
    with pytest.raises(MissingExtractError):
        landing_report(Extracts(spark, folder, fmt="csv"), DAILY_EXTRACTS)


def test_landing_report_counts_rows_and_columns(spark, sf_small):
    rows = {r["dataset"]: r for r in landing_report(Extracts(spark, sf_small), DAILY_EXTRACTS).collect()}
    assert [rows[d]["column_count"] for d in ("customers", "products", "orders")] == [8, 8, 10]
    assert all(r["status"] == "SUCCESS" for r in rows.values())


def test_csv_columns_are_found_by_their_header(spark, tmp_path):
    """The values are made up, one of them unreadable on purpose."""
    (tmp_path / "products_raw.csv").write_text(
        "category,product_id,unit_price,stock_quantity,shelf,product_name\nToys,P1,9.5,abc,12,Kite\nGarden,P2,oops,3,7,Rake\n")
    src = Extracts(spark, str(tmp_path), fmt="csv")
    rows = {r.product_id: r for r in src.products.collect()}
    assert (rows["P1"].product_name, rows["P1"].category, rows["P1"].unit_price) == ("Kite", "Toys", 9.5)
    assert rows["P1"].stock_quantity is None and rows["P1"].brand is None
    bad = {r.product_id: r.unreadable for r in unreadable_values(src.source(PRODUCTS), PRODUCTS.schema).collect()}
    assert bad == {"P1": {"stock_quantity": "abc"}, "P2": {"unit_price": "oops"}}
    assert landing_report(src, (PRODUCTS,)).first().column_count == 6


def test_damaged_file_is_not_available(spark, tmp_path):
    """The file's bytes are damaged on purpose."""
    (tmp_path / "orders_raw.parquet").write_bytes(b"PAR1 no parquet PAR1")
    assert not landing_manifest(Extracts(spark, str(tmp_path)), (ORDERS,)).first().available
