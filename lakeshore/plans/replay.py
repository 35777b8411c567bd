"""Return quarantined customers to silver once their fault is mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.rules import passes
from lakeshore.operators.quality import valid_rows
from lakeshore.plans.gold import VALID_ORDERS_CTE as _CTE
from lakeshore.plans.silver import CUSTOMER_RULES, quarantine_customers, valid_customers
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse
from lakeshore.store.versioned import VersionedTable

STATUSES = ("Active", "Inactive")


def with_clean_status(customers: DataFrame) -> DataFrame:
    """Statuses that differ from a known one only in case or surrounding spaces get its spelling."""
    written = F.lower(F.trim("customer_status"))
    clean = F.coalesce(*[F.when(written == status.lower(), status) for status in STATUSES], F.col("customer_status"))
    return customers.withColumn("customer_status", clean)


def replay_customers(silver: VersionedTable, quarantine: VersionedTable) -> DataFrame:
    """Move the quarantined customers whose only fault is how the status is written to silver.

    Silver gets them first, marked with the quarantine version they come from; then quarantine gets a
    version without them.  A run that stopped in between finds the mark and only does the second step.
    Returns the rows added, each once per quarantined row.
    """
    version = quarantine.latest_version()
    rows = quarantine.read(version)
    mended = valid_rows(with_clean_status(rows), CUSTOMER_RULES)
    if mended.isEmpty():
        return mended
    added = silver.append(mended, f"quarantine version {version}", "REPLAY")
    fails = with_clean_status(rows.withColumn("_row", F.struct(*rows.columns))).filter(~passes(CUSTOMER_RULES))
    quarantine.write(fails.select("_row.*"), "REPLAY")
    return silver.appended(added)


def replay_quarantined_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, customers = Lakehouse.fresh(spark), Extracts(spark, source_dir).customers
    silver, quarantine = (VersionedTable(lake, layer, "customers") for layer in ("silver", "quarantine"))
    silver.write(valid_customers(customers), "WRITE")
    quarantine.write(quarantine_customers(customers), "WRITE")
    return replay_customers(silver, quarantine)


REPLAY_QUARANTINED_CUSTOMERS_SQL = _CTE + """,
q AS (SELECT DISTINCT * FROM customers_raw EXCEPT SELECT * FROM c)
SELECT * REPLACE (CASE lower(trim(customer_status, ' ')) WHEN 'active' THEN 'Active' ELSE 'Inactive' END AS customer_status)
FROM q WHERE customer_id IS NOT NULL AND email IS NOT NULL AND lower(trim(customer_status, ' ')) IN ('active', 'inactive')"""
