"""The medallion run: landing profile, bronze, silver with quarantine, gold.

Each stage writes its tables and appends one audit row per table it wrote,
right after that write succeeded.  A stage starts only after the previous one
has finished; rerunning replaces every table and appends fresh audit rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.profile import column_profile, partition_profile, repartition_table
from lakeshore.plans.gold import build_gold
from lakeshore.plans.silver import (quarantine_customers, quarantine_orders, quarantine_products,
                                    valid_customers, valid_orders, valid_products)
from lakeshore.sources.extracts import DAILY_EXTRACTS, Extracts
from lakeshore.sources.landing import add_lineage, landing_manifest, landing_report
from lakeshore.store.lakehouse import AuditLog, Lakehouse
from lakeshore.store.versioned import VersionedTable

DATASETS = ("customers", "products", "orders")
SCHEMAS = {d.name: d.schema for d in DAILY_EXTRACTS}
SPLITS = {
    "customers": (valid_customers, quarantine_customers),
    "products": (valid_products, quarantine_products),
    "orders": (valid_orders, quarantine_orders),
}


def landing_stage(lake: Lakehouse, src: Extracts) -> DataFrame:
    """Profile the extracts and replace the landing validation report."""
    lake.overwrite("audit", "landing_validation_report", landing_report(src, DAILY_EXTRACTS))
    return lake.table("audit", "landing_validation_report")


def run_concurrently(tasks: list) -> None:
    """Run a stage's independent tasks as concurrent Spark jobs and wait for all.

    Small tables then use executors a large one leaves idle.  The first error
    is raised after every task has finished, so the next stage never starts
    after a failure.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        for future in futures:
            future.result()


def bronze_stage(lake: Lakehouse, audit: AuditLog, src: Extracts) -> None:
    """Each extract unchanged into its bronze table, with lineage; one audit row each.

    Columns that an extract has beyond the declared ones are kept too; silver leaves them out.
    """
    def load(d):
        def task():
            rows = lake.overwrite("bronze", d.name, add_lineage(src.whole(d)))
            audit.record("Bronze Ingestion", d.name, rows)
        return task
    run_concurrently([load(d) for d in DAILY_EXTRACTS])


def silver_orders_table(lake: Lakehouse) -> VersionedTable:
    """Silver orders keep versions: changes after the pipeline become versions 1, 2, ..."""
    return VersionedTable(lake, "silver", "orders", keys=["order_id"])


def silver_stage(lake: Lakehouse, audit: AuditLog, prepare: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Split each bronze table into silver and quarantine; audit the silver counts.

    ``prepare``, if given, is applied to each table's rows before they are validated.

    Silver orders is written as a new WRITE version, so a rerun rebuilds it
    from bronze and later changes stay readable as older versions.
    """
    def split(name):
        def task():
            bronze = lake.table("bronze", name).select(*SCHEMAS[name].fieldNames())
            if prepare:
                bronze = prepare(bronze)
            valid, quarantine = SPLITS[name]
            if name == "orders":
                table = silver_orders_table(lake)
                rows = table.row_count(table.write(valid(bronze), "WRITE"))
            else:
                rows = lake.overwrite("silver", name, valid(bronze))
            lake.overwrite("quarantine", name, quarantine(bronze))
            audit.record("Silver Transformation", name, rows)
        return task
    run_concurrently([split(name) for name in DATASETS])


def gold_stage(lake: Lakehouse, audit: AuditLog) -> None:
    tables = build_gold(lake.table("silver", "orders"), lake.table("silver", "customers"),
                        lake.table("silver", "products"))
    def build(name, df):
        def task():
            audit.record("Gold Analytics", name, lake.overwrite("gold", name, df))
        return task
    run_concurrently([build(name, df) for name, df in tables.items()])


def medallion_pipeline(lake: Lakehouse, src: Extracts) -> DataFrame:
    """Landing to gold in order; returns the audit rows this run appended."""
    audit = AuditLog(lake)
    landing_stage(lake, src)
    bronze_stage(lake, audit, src)
    silver_stage(lake, audit)
    gold_stage(lake, audit)
    return audit.appended()


def validation_counts(lake: Lakehouse) -> DataFrame:
    """Rows of the three silver and three quarantine tables."""
    return _count_tables(lake, [(layer, name) for layer in ("silver", "quarantine") for name in DATASETS],
                         ("layer", "dataset"))


def layer_inventory(lake: Lakehouse) -> DataFrame:
    """Every stored table of every layer with its row count."""
    return _count_tables(lake, lake.tables(), ("layer", "table_name"))


def _count_tables(lake: Lakehouse, tables: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    parts = [lake.table(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias(names[0]), F.lit(name).alias(names[1]), "row_count")
             for layer, name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_profile(src: Extracts) -> DataFrame:
    parts = [column_profile(src.whole(d), d.table) for d in DAILY_EXTRACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- jobs ---------------------------------------------------------------------------

def landing_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_manifest(Extracts(spark, source_dir), DAILY_EXTRACTS)


def landing_profile_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_stage(Lakehouse.fresh(spark), Extracts(spark, source_dir))


def data_profile_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_profile(Extracts(spark, source_dir))


def bronze_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    audit = AuditLog(lake)
    bronze_stage(lake, audit, Extracts(spark, source_dir))
    return audit.appended()


def silver_transformation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    bronze_stage(lake, AuditLog(lake), Extracts(spark, source_dir))
    audit = AuditLog(lake)
    silver_stage(lake, audit)
    return audit.appended()


def gold_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    earlier = AuditLog(lake)
    bronze_stage(lake, earlier, Extracts(spark, source_dir))
    silver_stage(lake, earlier)
    audit = AuditLog(lake)
    gold_stage(lake, audit)
    return audit.appended()


def medallion_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return medallion_pipeline(Lakehouse.fresh(spark), Extracts(spark, source_dir))


def audit_trail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit row of one medallion run, newest first."""
    lake = Lakehouse.fresh(spark)
    medallion_pipeline(lake, Extracts(spark, source_dir))
    return AuditLog(lake).trail()


def silver_partition_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per non-empty partition of silver orders spread round-robin over 8 partitions."""
    spread, _ = repartition_table(valid_orders(Extracts(spark, source_dir).orders), 8)
    return partition_profile(spread)


def validation_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    audit = AuditLog(lake)
    bronze_stage(lake, audit, Extracts(spark, source_dir))
    silver_stage(lake, audit)
    return validation_counts(lake)


def layer_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    medallion_pipeline(lake, Extracts(spark, source_dir))
    return layer_inventory(lake)


_V = """
WITH v AS (SELECT * FROM orders_raw WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
             AND quantity > 0 AND CAST(delivery_date AS TIMESTAMP) >= order_date),
c AS (SELECT * FROM customers_raw WHERE customer_id IS NOT NULL AND email IS NOT NULL AND customer_status IN ('Active', 'Inactive')),
p AS (SELECT * FROM products_raw WHERE product_id IS NOT NULL AND category IS NOT NULL AND unit_price > 0),
qc AS (SELECT DISTINCT * FROM customers_raw EXCEPT SELECT * FROM c),
qp AS (SELECT DISTINCT * FROM products_raw EXCEPT SELECT * FROM p),
qo AS (SELECT DISTINCT * FROM orders_raw EXCEPT SELECT * FROM v)
"""

LANDING_MANIFEST_SQL = """
SELECT 'customers' AS dataset, (SELECT count(*) > 0 FROM customers_raw) AS available
UNION ALL SELECT 'products', (SELECT count(*) > 0 FROM products_raw)
UNION ALL SELECT 'orders', (SELECT count(*) > 0 FROM orders_raw)"""

LANDING_PROFILE_REPORT_SQL = """
SELECT 'customers' AS dataset, count(*) AS row_count, CAST(8 AS BIGINT) AS column_count, 'SUCCESS' AS status FROM customers_raw
UNION ALL SELECT 'products', count(*), 8, 'SUCCESS' FROM products_raw
UNION ALL SELECT 'orders', count(*), 10, 'SUCCESS' FROM orders_raw"""

VALIDATION_COUNTS_SQL = _V + """
SELECT 'silver' AS layer, 'customers' AS dataset, count(*) AS row_count FROM c
UNION ALL SELECT 'silver', 'products', count(*) FROM p
UNION ALL SELECT 'silver', 'orders', count(*) FROM v
UNION ALL SELECT 'quarantine', 'customers', count(*) FROM qc
UNION ALL SELECT 'quarantine', 'products', count(*) FROM qp
UNION ALL SELECT 'quarantine', 'orders', count(*) FROM qo"""


def _profile_sql() -> str:
    parts = []
    for d in DAILY_EXTRACTS:
        for f in d.schema.fields:
            parts.append(
                f"SELECT '{d.table}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count "
                f"FROM {d.table}")
    return "\nUNION ALL ".join(parts)


#: One statement per column of the three extracts, generated from their schemas.
DATA_PROFILE_COLUMNS_SQL = _profile_sql()

LAYER_INVENTORY_SQL = _V + """,
daily AS (SELECT CAST(order_date AS DATE) AS d FROM v GROUP BY 1),
monthly AS (SELECT year(order_date), month(order_date) FROM v GROUP BY 1, 2),
cs AS (SELECT v.customer_id, c.first_name, c.last_name FROM v JOIN c ON v.customer_id = c.customer_id GROUP BY ALL),
ps AS (SELECT v.product_id, p.product_name, p.category FROM v JOIN p ON v.product_id = p.product_id GROUP BY ALL)
SELECT 'audit' AS layer, 'landing_validation_report' AS table_name, CAST(3 AS BIGINT) AS row_count
UNION ALL SELECT 'audit', 'pipeline_audit', 10
UNION ALL SELECT 'bronze', 'customers', count(*) FROM customers_raw
UNION ALL SELECT 'bronze', 'products', count(*) FROM products_raw
UNION ALL SELECT 'bronze', 'orders', count(*) FROM orders_raw
UNION ALL SELECT 'silver', 'customers', count(*) FROM c
UNION ALL SELECT 'silver', 'products', count(*) FROM p
UNION ALL SELECT 'silver', 'orders', count(*) FROM v
UNION ALL SELECT 'quarantine', 'customers', count(*) FROM qc
UNION ALL SELECT 'quarantine', 'products', count(*) FROM qp
UNION ALL SELECT 'quarantine', 'orders', count(*) FROM qo
UNION ALL SELECT 'gold', 'daily_sales', count(*) FROM daily
UNION ALL SELECT 'gold', 'monthly_sales', count(*) FROM monthly
UNION ALL SELECT 'gold', 'customer_summary', count(*) FROM cs
UNION ALL SELECT 'gold', 'product_summary', count(*) FROM ps"""
