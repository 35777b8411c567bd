"""Clean badly written text in the extracts before validation, so that fewer rows end in quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import ascii_lower
from lakeshore.plans.pipeline import DATASETS, SCHEMAS, bronze_stage, silver_stage
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import AuditLog, Lakehouse

#: How each status is written, by its lower-case form.
SPELLINGS = {
    "customer_status": {"active": "Active", "inactive": "Inactive"},
    "order_status": {"completed": "Completed", "pending": "Pending", "cancelled": "Cancelled", "canceled": "Cancelled",
                     "shipped": "Shipped", "returned": "Returned"},
}


def common_spelling(rows: DataFrame, column: str) -> DataFrame:
    """Per text, upper and lower case ignored (``folded``), how most rows write it (``spelling``)."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(ascii_lower(column).alias("folded")).agg(
        F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("spelling"))


def _clean_text(name: str) -> Column:
    text = F.nullif(F.trim(name), F.lit(""))
    if name == "email":
        return ascii_lower(text)
    written = [F.when(ascii_lower(text) == key, value) for key, value in SPELLINGS.get(name, {}).items()]
    return F.coalesce(*written, text)


def clean_rows(rows: DataFrame) -> DataFrame:
    """Each row as it was (``before``) and as it should be written (``after``).

    Text loses the spaces around it, and is NULL when nothing is left; e-mail addresses are in lower
    case; statuses and categories have one spelling each.  Cleaning clean rows changes nothing.
    """
    clean = [_clean_text(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
             for f in rows.schema]
    pairs = rows.select(F.struct("*").alias("before"), F.struct(*clean).alias("after"))
    if "category" not in rows.columns:
        return pairs
    spelling = common_spelling(pairs.select("after.category"), "category")
    return (pairs.join(spelling, ascii_lower("after.category") == F.col("folded"), "left")
            .select("before", F.col("after").withField("category", F.col("spelling")).alias("after")))


def changed_values(pairs: DataFrame, dataset: str) -> DataFrame:
    """Each distinct value that cleaning changes, what it becomes and in how many rows."""
    texts = [f.name for f in pairs.schema["before"].dataType if f.dataType.simpleString() == "string"]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("value_before"),
                                F.col(f"after.{c}").alias("value_after")) for c in texts])
    changed = F.filter(values, lambda v: ~v["value_before"].eqNullSafe(v["value_after"]))
    return (pairs.select(F.inline(changed)).groupBy("column_name", "value_before", "value_after")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(dataset).alias("dataset"), "column_name", "value_before", "value_after", "row_count"))


def clean_extract_values(lake: Lakehouse, audit: AuditLog) -> DataFrame:
    """Rebuild silver and quarantine from cleaned bronze rows; returns every value changed.

    The bronze tables stay as they were delivered.
    """
    silver_stage(lake, audit, prepare=lambda rows: clean_rows(rows).select("after.*"))
    reports = [changed_values(clean_rows(lake.table("bronze", name).select(*SCHEMAS[name].fieldNames())), name)
               for name in DATASETS]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def clean_extract_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    audit = AuditLog(lake)
    bronze_stage(lake, audit, Extracts(spark, source_dir))
    return clean_extract_values(lake, audit)


def _changes_sql(dataset: str, columns: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, {c} AS value_before, {after} AS value_after, "
        f"count(*) AS row_count\nFROM {dataset}_raw WHERE {c} IS DISTINCT FROM {after} GROUP BY ALL"
        for c, after in columns.items())


def _trimmed(*columns: str) -> dict[str, str]:
    return {c: f"nullif(trim({c}, ' '), '')" for c in columns}


CLEAN_EXTRACT_VALUES_SQL = """
WITH n AS (SELECT nullif(trim(category, ' '), '') AS spelling, count(*) AS n FROM products_raw GROUP BY 1),
s AS (SELECT lower(spelling) AS folded, first(spelling ORDER BY n DESC, spelling) AS spelling FROM n GROUP BY 1)
""" + "\nUNION ALL\n".join([
    _changes_sql("customers", _trimmed("customer_id", "first_name", "last_name", "city") | {
        "email": "nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')",
        "customer_status": """CASE lower(trim(customer_status, ' ')) WHEN 'active' THEN 'Active'
            WHEN 'inactive' THEN 'Inactive' ELSE nullif(trim(customer_status, ' '), '') END"""}),
    _changes_sql("products", _trimmed("product_id", "product_name", "brand", "supplier") | {
        "category": "(SELECT spelling FROM s WHERE folded = lower(trim(category, ' ')))"}),
    _changes_sql("orders", _trimmed("order_id", "customer_id", "product_id", "extract_file") | {
        "order_status": """CASE WHEN lower(trim(order_status, ' ')) = 'canceled' THEN 'Cancelled'
            WHEN lower(trim(order_status, ' ')) IN ('completed', 'pending', 'cancelled', 'shipped', 'returned')
            THEN upper(trim(order_status, ' ')[1]) || lower(trim(order_status, ' ')[2:])
            ELSE nullif(trim(order_status, ' '), '') END"""})])
