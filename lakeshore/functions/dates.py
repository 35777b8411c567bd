"""Calendar helpers on date and timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ts: str = "order_date", prefix: str = "order") -> dict[str, Column]:
    """``<prefix>_date_only``, ``<prefix>_year`` and ``<prefix>_month`` of a timestamp."""
    return {
        f"{prefix}_date_only": F.to_date(F.col(ts)),
        f"{prefix}_year": F.year(F.col(ts)),
        f"{prefix}_month": F.month(F.col(ts)),
    }


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
