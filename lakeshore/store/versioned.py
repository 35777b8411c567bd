"""Versioned Parquet tables: every change is a new, readable version.

Layout under ``<root>/<layer>/<name>``:

* ``versions/<n>``   full snapshot of version ``n`` (WRITE, UPDATE, DELETE, MERGE)
* ``changes/group=<n>``  upsert change sets, one ``version`` value each: version
  ``n`` is its base snapshot with every change set up to ``n`` merged in by
  key.  Applying daily batches writes only the batches, not the whole table,
  and the batches committed together share one group of files.
* ``history``        one row per committed version.

An APPEND version stores the added rows alone and reads its parent version with them.
A REPLACE version also stores which values they replace (``replaced/<n>``), and leaves out
its parent's rows with those.

An ADD COLUMNS version stores no data: it reads its parent version with the new
columns as NULL, so earlier versions keep their schema and files.

A version's data is written first and its history row appended last, so a
failed write is never read, and a retried version simply overwrites the
unreferenced files.  One writer per table is assumed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.changes import ColumnExistsError, latest_per_key, merge_upsert
from lakeshore.session import data_files, path_exists
from lakeshore.store.lakehouse import Lakehouse

HISTORY_DDL = ("version BIGINT, operation STRING, row_count BIGINT, committed_at TIMESTAMP, "
               "kind STRING, parent_version BIGINT, detail STRING")


class VersionedTable:
    def __init__(self, lake: Lakehouse, layer: str, name: str, keys: list[str] | None = None):
        self.lake = lake
        self.spark = lake.spark
        self.layer = layer
        self.name = name
        self.keys = keys or []
        self.base = lake.path(layer, name)
        self._cache: dict[int, dict] | None = None

    # -- paths ---------------------------------------------------------------
    def version_path(self, version: int) -> str:
        return f"{self.base}/versions/{version:010d}"

    @property
    def changes_path(self) -> str:
        return f"{self.base}/changes"

    @property
    def history_path(self) -> str:
        return f"{self.base}/history"

    # -- history -------------------------------------------------------------
    def _history_all(self) -> DataFrame | None:
        if not path_exists(self.spark, self.history_path):
            return None
        return self.spark.read.schema(HISTORY_DDL).parquet(self.history_path)

    def _entries(self) -> dict[int, dict]:
        """All committed versions (one small row each) keyed by number.

        Read once and then kept current by this object's own commits (one
        writer per table).
        """
        if self._cache is None:
            h = self._history_all()
            self._cache = {} if h is None else {r["version"]: r.asDict() for r in h.collect()}
        return self._cache

    def latest_version(self) -> int | None:
        entries = self._entries()
        return max(entries) if entries else None

    def row_count(self, version: int | None = None) -> int | None:
        """Rows of a version as recorded when it was committed."""
        entries = self._entries()
        return entries[max(entries) if version is None else version]["row_count"]

    def history(self) -> DataFrame:
        """Versions newest first: version, operation, row_count, committed_at."""
        h = self._history_all()
        if h is None:
            return self.spark.createDataFrame([], "version BIGINT, operation STRING, row_count BIGINT, committed_at TIMESTAMP")
        return h.select("version", "operation", "row_count", "committed_at").orderBy(F.desc("version"))

    def _commit(self, rows: list[tuple]) -> None:
        entries = self._entries()
        now = datetime.now(timezone.utc)
        data = [(v, op, n, now, kind, parent, detail) for v, op, n, kind, parent, detail in rows]
        self.spark.createDataFrame(data, HISTORY_DDL).coalesce(1).write.mode("append").parquet(self.history_path)
        names = ["version", "operation", "row_count", "committed_at", "kind", "parent_version", "detail"]
        for row in data:
            entries[row[0]] = dict(zip(names, row))

    # -- writes --------------------------------------------------------------
    def write(self, df: DataFrame, operation: str) -> int:
        """Store ``df`` as a full snapshot and commit it as the next version."""
        version = self._next_version()
        obs = Observation(f"{self.name}_v{version}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .parquet(self.version_path(version)))
        self._commit([(version, operation, int(obs.get["rows"]), "snapshot", None, None)])
        self._register(version, df.schema)
        return version

    def append(self, df: DataFrame, source: str, operation: str = "APPEND") -> int:
        """Commit the rows of ``df`` as an addition to the latest version.

        ``source`` names where they come from.  Rows from a source that is already committed are not
        added again, so a load stopped at any point can simply be repeated.  Returns the version that
        holds them; ``appended`` reads them alone.
        """
        entries = self._entries()
        for version, entry in entries.items():
            if entry["kind"] == "append" and entry["detail"] == source:
                return version
        parent = max(entries)
        obs = Observation(f"{self.name}_v{parent + 1}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .parquet(self.version_path(parent + 1)))
        before = entries[parent]["row_count"]
        rows = None if before is None else before + int(obs.get["rows"])
        self._commit([(parent + 1, operation, rows, "append", parent, source)])
        return parent + 1

    def replaced_path(self, version: int) -> str:
        return f"{self.base}/replaced/{version:010d}"

    def replace(self, df: DataFrame, values: DataFrame, operation: str = "REPLACE") -> int:
        """Commit ``df`` in place of every row that has one of ``values`` (one or more columns) in those columns.

        Only the new rows and the values are written.  NULL replaces nothing.
        """
        parent = self.latest_version()
        values.distinct().write.mode("overwrite").parquet(self.replaced_path(parent + 1))
        df.write.mode("overwrite").parquet(self.version_path(parent + 1))
        rows = self._with_replaced(self.read(parent), parent + 1).count()
        self._commit([(parent + 1, operation, rows, "replace", parent, ", ".join(values.columns))])
        return parent + 1

    def _with_replaced(self, rows: DataFrame, version: int) -> DataFrame:
        values = self.spark.read.parquet(self.replaced_path(version))
        kept = rows.join(values, values.columns, "left_anti").select(*rows.columns)
        return kept.unionByName(self.appended(version), allowMissingColumns=True)

    def appended(self, version: int) -> DataFrame:
        """The rows that an APPEND or REPLACE version added."""
        return self.spark.read.parquet(self.version_path(version))

    def differing_rows(self, since: int) -> tuple[DataFrame, DataFrame]:
        """Rows of version ``since`` and of the latest one, in which all differences between them lie.

        If one REPLACE lies between them, these are the replaced and the new rows alone, else both versions whole.
        """
        old, latest = self.read(since), self.latest_version()
        entry = self._entries()[latest]
        if entry["kind"] != "replace" or entry["parent_version"] != since:
            return old, self.read()
        values = self.spark.read.parquet(self.replaced_path(latest))
        new = old.filter(F.lit(False)).unionByName(self.appended(latest), allowMissingColumns=True)
        return old.join(values, values.columns, "left_semi").select(*old.columns), new

    def add_columns(self, fields: list[tuple[str, T.DataType]]) -> int:
        """Metadata-only version with new NULL columns; existing ones fail."""
        parent = self.latest_version()
        current = self.read(parent)
        existing = {c.lower() for c in current.columns}
        for name, _ in fields:
            if name.lower() in existing:
                raise ColumnExistsError(f"column {name!r} already exists")
        entries = self._entries()
        detail = ", ".join(f"{n} {t.simpleString()}" for n, t in fields)
        version = parent + 1
        self._commit([(version, "ADD COLUMNS", entries[parent]["row_count"], "columns", parent, detail)])
        return version

    def apply_change_sets(self, changes: DataFrame, sequence_col: str, operation: str = "MERGE",
                          count_rows: bool = True, source: str | None = None) -> list[int]:
        """Commit one upsert version per distinct ``sequence_col`` value, in order.

        ``changes`` holds the table's columns plus ``sequence_col`` and at most
        one row per key and sequence value.  Sequence values already committed
        are skipped, so a rerun after a stop resumes at the first one not yet
        applied and applies none twice.  All pending sets are written by one
        job into one file group, sorted by version.

        ``source`` names the feed when several number their sets alike.

        ``count_rows`` records each version's row count in the history, which
        reads the keys of the base and of all its change sets; a stream that
        commits a version per micro-batch turns it off and records NULL.
        """
        if not self.keys:
            raise ValueError("change sets need key columns")
        entries = self._entries()
        if not entries:
            raise ValueError("write a first snapshot before applying changes")
        label = f"{source}:{{}}".format if source else str
        done = {e["detail"] for e in entries.values() if e["kind"] == "changes"}
        last = max(entries)
        # Sets in a row share one base; an added column starts a new base.
        base = entries[last]["parent_version"] if entries[last]["kind"] == "changes" else last
        # The sequence values are bounded by the number of batches (days), not rows.
        pending = sorted(r[0] for r in changes.select(sequence_col).distinct().collect()
                         if label(r[0]) not in done)
        if not pending:
            return []
        numbers = {seq: last + 1 + i for i, seq in enumerate(pending)}
        mapping = self.spark.createDataFrame(list(numbers.items()), f"_seq {changes.schema[sequence_col].dataType.simpleString()}, version BIGINT")
        cols = [c for c in changes.columns if c != sequence_col]
        staged = (changes.withColumnRenamed(sequence_col, "_seq")
                  .join(F.broadcast(mapping), "_seq")  # one row per batch: bounded
                  .select(*cols, "version"))
        group = f"{self.changes_path}/group={last + 1:010d}"
        staged.sortWithinPartitions("version").write.mode("overwrite").parquet(group)
        counts = (self._change_row_counts(base, last + len(pending), entries[base]["row_count"], group)
                  if count_rows else {})
        self._commit([(numbers[seq], operation, counts.get(numbers[seq]), "changes", base, label(seq))
                      for seq in pending])
        return [numbers[s] for s in pending]

    def _change_row_counts(self, base: int, upto: int, base_rows: int, new_group: str) -> dict[int, int]:
        """Row count of each change version: the base rows plus the new keys so far.

        A replacement keeps a key's row multiplicity; only a key no earlier
        version had adds a row, at the version where it first appears.
        """
        changes = self._changes_between(base, upto, [new_group])
        first_seen = changes.groupBy(*self.keys).agg(F.min("version").alias("first_version"))
        base_keys = self.read(base).select(*self.keys)
        new_per_version = dict(
            first_seen.join(base_keys, self.keys, "left_anti").groupBy("first_version").count().collect())
        out, total = {}, base_rows
        for v in range(base + 1, upto + 1):
            total += new_per_version.get(v, 0)
            out[v] = total
        return out

    def _changes_between(self, after: int, upto: int, uncommitted: list[str] | None = None) -> DataFrame:
        """The change rows of some versions; files of other versions are not opened."""
        groups = self._change_groups(after, upto) + (uncommitted or [])
        return (self.spark.read.option("mergeSchema", True).parquet(*groups)
                .filter((F.col("version") > after) & (F.col("version") <= upto)))

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _register(self, version: int, schema: T.StructType | None = None) -> None:
        """Point the catalog table at a snapshot version.

        The catalog entry follows snapshots only; a version made of change
        sets is read with ``read()``, which merges them on their snapshot.
        """
        self.lake.ensure_layer(self.layer)
        name = self.lake.qualified(self.layer, self.name)
        columns = "" if schema is None else "(" + ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ") "
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} {columns}USING parquet LOCATION '{self.version_path(version)}'")

    # -- reads ---------------------------------------------------------------
    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest)."""
        entries = self._entries()
        if not entries:
            raise ValueError(f"{self.layer}.{self.name} has no versions")
        version = max(entries) if version is None else version
        if version not in entries:
            raise ValueError(f"version {version} of {self.layer}.{self.name} does not exist")
        return self._read(version, entries)

    def _read(self, version: int, entries: dict[int, dict]) -> DataFrame:
        entry = entries[version]
        if entry["kind"] == "snapshot":
            return self.spark.read.parquet(self.version_path(version))
        if entry["kind"] == "columns":
            parent = self._read(entry["parent_version"], entries)
            schema = T._parse_datatype_string(entry["detail"])
            return parent.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema.fields})
        base = self._read(entry["parent_version"], entries)
        if entry["kind"] == "append":
            return base.unionByName(self.appended(version), allowMissingColumns=True)
        if entry["kind"] == "replace":
            return self._with_replaced(base, version)
        changes = self._changes_between(entry["parent_version"], version)
        latest = latest_per_key(changes, self.keys, ["version"]).drop("version")
        if entries[entry["parent_version"]]["row_count"] == 0:
            return latest.select(*base.columns)  # nothing to merge them into
        return merge_upsert(base, latest, self.keys, check=False)

    def has_changes_beside(self, source: str) -> bool:
        """Whether change sets of another feed than ``source`` were ever committed."""
        return any(e["kind"] == "changes" and not e["detail"].startswith(f"{source}:") for e in self._entries().values())

    def changed_share(self) -> float:
        """Bytes of the change files since the last snapshot, as a share of that snapshot."""
        snapshot = max(v for v, e in self._entries().items() if e["kind"] == "snapshot")
        changed = sum(size for group in self._change_groups(snapshot) for _, size in data_files(self.spark, group))
        stored = sum(size for _, size in data_files(self.spark, self.version_path(snapshot)))
        return changed / max(1, stored)

    def _change_groups(self, after: int, upto: int | None = None) -> list[str]:
        """Folders of the change sets committed after one version, up to another."""
        entries = self._entries()
        upto = max(entries) if upto is None else upto
        found = [f"{self.changes_path}/group={v:010d}" for v, e in sorted(entries.items())
                 if after < v <= upto and e["kind"] == "changes"]
        return [path for path in found if path_exists(self.spark, path)]

    def compact(self) -> int:
        """Materialise the latest version as a snapshot (operation OPTIMIZE).

        Reads of later versions then merge only the change sets after it.
        The rows are those of the version it compacts; earlier versions stay.
        """
        return self.write(self.read(), "OPTIMIZE")

    def _data_paths(self, version: int, entries: dict[int, dict]) -> list[str]:
        entry = entries[version]
        if entry["kind"] == "snapshot":
            return [self.version_path(version)]
        below = self._data_paths(entry["parent_version"], entries)
        if entry["kind"] == "columns":
            return below
        if entry["kind"] == "append":
            return below + [self.version_path(version)]
        if entry["kind"] == "replace":
            return below + [self.replaced_path(version), self.version_path(version)]
        return below + self._change_groups(entry["parent_version"], version)

    def data_folders(self) -> list[str]:
        """The folders that hold the rows of any version."""
        own = [self.version_path(v) for v, e in self._entries().items() if e["kind"] in ("snapshot", "append", "replace")]
        return own + self._change_groups(-1)

    def detail(self) -> DataFrame:
        """Storage details of the latest version: format, location, files, bytes.

        Lists the files a read of that version touches: its snapshot, and the
        change sets merged on it.
        """
        entries = self._entries()
        latest = max(entries)
        sizes = [size for path in self._data_paths(latest, entries) for _, size in data_files(self.spark, path)]
        return self.spark.createDataFrame(
            [("parquet", self.base, latest, len(sizes), sum(sizes))],
            "format STRING, location STRING, version BIGINT, num_files BIGINT, size_in_bytes BIGINT")
