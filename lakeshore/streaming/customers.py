"""Streaming current customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.sources.extracts import CUSTOMERS_SCHEMA
from lakeshore.store.lakehouse import Lakehouse
from lakeshore.streaming.orders import latest_state_stream
from lakeshore.streaming.runner import customer_stream

CUSTOMER_TIEBREAK = ["updated_at", "customer_status", "email"]


def stream_customers_current(spark: SparkSession, landing_dir: str, lake: Lakehouse,
                             trigger: dict | None = None) -> DataFrame:
    """Upsert customer changes by id; a change never replaces a later version."""
    return latest_state_stream(spark, customer_stream(spark, landing_dir), lake, "silver", "customers_current",
                               "customer_id", CUSTOMER_TIEBREAK, CUSTOMERS_SCHEMA, "customers_current", trigger)
