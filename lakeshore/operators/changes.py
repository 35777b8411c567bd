"""Row-level table changes as pure DataFrame transforms.

Each returns the changed table; storing it is a separate step (see
``lakeshore.store.versioned``).  Conditions follow SQL: only rows where the
condition is TRUE are touched, so a NULL test leaves the row as it was.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import materialize

class MergeConflictError(ValueError):
    """Several source rows match the same target row."""


class ColumnExistsError(ValueError):
    """A column to add is already present."""


def update_where(df: DataFrame, assignments: dict[str, Column], condition: Column) -> DataFrame:
    """Set ``assignments`` on rows where ``condition`` is TRUE; values keep their types.

    Every assignment reads the old row.
    """
    hit = F.coalesce(condition, F.lit(False))
    cols = []
    for field in df.schema.fields:
        if field.name in assignments:
            new = assignments[field.name].cast(field.dataType)
            cols.append(F.when(hit, new).otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def update_all(df: DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on every row, cast back to each column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: e.cast(types[c]) for c, e in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is TRUE; NULL keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def add_columns(df: DataFrame, fields: Iterable[tuple[str, T.DataType]]) -> DataFrame:
    """Append empty nullable columns; fails if one already exists."""
    fields = list(fields)
    existing = {c.lower() for c in df.columns}
    for name, _ in fields:
        if name.lower() in existing:
            raise ColumnExistsError(f"column {name!r} already exists")
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in fields})


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (NULL below any value).

    A struct max is an ordinary aggregate, so it combines partially on the map
    side and a hot key is never gathered into one task.  When rows still tie,
    the remaining columns decide, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def check_unique_matches(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise when two source rows share a key that some target row has.

    Repeated keys that match nothing are allowed (they are all inserted).
    """
    any_null = reduce(operator.or_, [F.col(k).isNull() for k in keys])
    repeated = (source.filter(~any_null)
                .groupBy(*keys).count().filter(F.col("count") > 1).select(*keys))
    if repeated.limit(1).count() == 0:
        return
    clash = repeated.join(target.select(*keys), keys, "left_semi")
    if clash.limit(1).count() > 0:
        raise MergeConflictError(f"several source rows match one target row on {keys}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 check: bool = True) -> DataFrame:
    """MERGE: matched target rows are replaced whole by their source row, other
    source rows are inserted, and unmatched target rows stay.

    ``source`` must have the target's columns.  A NULL in the source overwrites
    the target value, NULL keys never match, every repeated target row is
    replaced, and repeated new keys are all inserted.

    The source is computed once.  Both joins are plain equi-joins, so adaptive
    execution broadcasts a side that measures small and splits a key that a
    large share of the target rows has.
    """
    cols = target.columns
    source = materialize(source.select(*cols))
    if check:
        check_unique_matches(target, source, keys)
    old, new = _renamed(target, cols, "_t"), _renamed(source, cols, "_s").withColumn("_matched", F.lit(True))
    same_key = [F.col(f"_t{cols.index(k)}") == F.col(f"_s{cols.index(k)}") for k in keys]
    kept = old.join(new, same_key, "left").select(
        *[F.when(F.col("_matched"), F.col(f"_s{i}")).otherwise(F.col(f"_t{i}")).alias(c) for i, c in enumerate(cols)])
    return kept.unionByName(source.join(target.select(*keys), keys, "left_anti").select(*cols))


def _renamed(df: DataFrame, cols: list[str], tag: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{tag}{i}") for i, c in enumerate(cols)])
