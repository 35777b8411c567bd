"""Money helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(c: Column) -> Column:
    """Round half up to cents, as Spark's ``round`` does; NULL stays NULL."""
    return F.round(c, 2)
