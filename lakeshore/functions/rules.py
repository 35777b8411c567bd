"""Named validation rules.

A rule is a boolean Column that may evaluate to NULL.  A row passes only when
every rule is TRUE; a FALSE *or* NULL result sends it to quarantine, so no row
is lost from both sides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    name: str
    check: Callable[[], Column]

    def column(self) -> Column:
        return self.check()

    def failed(self) -> Column:
        """TRUE when the rule is FALSE or NULL."""
        return ~F.coalesce(self.check(), F.lit(False))


def all_pass(rules: list[Rule]) -> Column:
    """Conjunction of the rules; NULL when none is FALSE and some are NULL."""
    return reduce(lambda a, b: a & b, [r.column() for r in rules])


def passes(rules: list[Rule]) -> Column:
    """TRUE exactly when every rule is TRUE (NULL counts as failing)."""
    return F.coalesce(all_pass(rules), F.lit(False))


def not_null(column: str) -> Rule:
    return Rule(f"{column}_not_null", lambda: F.col(column).isNotNull())


def positive(column: str, name: str | None = None) -> Rule:
    # NaN compares greater than every number in Spark, so a NaN value passes.
    return Rule(name or f"{column}_positive", lambda: F.col(column) > F.lit(0))


def one_of(column: str, values: list[str], name: str) -> Rule:
    # Exact match: case and surrounding spaces count; NULL gives NULL.
    return Rule(name, lambda: F.col(column).isin(*values))


def start_of_day_not_before(day_column: str, ts_column: str, name: str,
                            ts_type: T.DataType = T.TimestampNTZType()) -> Rule:
    """``day_column`` taken as midnight at the start of that day is >= ``ts_column``."""
    def check() -> Column:
        if isinstance(ts_type, T.DateType):
            return F.col(day_column).cast(T.DateType()) >= F.col(ts_column)
        return F.col(day_column).cast(ts_type) >= F.col(ts_column)
    return Rule(name, check)
