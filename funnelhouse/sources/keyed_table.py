"""Merge-on-read upserts on plain Parquet: write only changes, and read the latest one per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import column
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.operators.relational import derive, literal_table, stack
from funnelhouse.sources.schemas import Schema, to_ddl
from funnelhouse.sources.store import Store

_VERSION_COLUMN = "change_no"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key, stored as a base snapshot and versioned change sets.

    A merge writes only its changed rows to a separate partition, which becomes visible once the
    write is complete. An interrupted merge therefore leaves the table unchanged and can be retried
    with the same version. After `compact_after` merges, the changes are compacted into a new base.
    Older partitions are then no longer read, and are left to the storage retention policy.

    Files are sorted by `cluster_by`, so that a filter on those columns skips most of them.
    """

    store: Store
    name: str
    keys: Sequence[str]
    schema: Schema
    cluster_by: Sequence[str] = ()
    compact_after: float = 32

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table doesn't exist yet."""
        base_versions, change_versions = self._needed_parts(inf)
        return max([*base_versions, *change_versions], default=None)

    def require_not_ahead_of(self, version: int) -> None:
        """Raise if a later version exists, such as when a stream has lost its checkpoint."""
        latest = self.version()
        if latest is not None and latest > version:
            raise ValueError(f"{self.name} is at version {latest}, ahead of {version}")

    def write_base(self, df: DataFrame, version: int) -> None:
        """Write a full snapshot of the table as of `version`."""
        clustered = (
            df.repartitionByRange(*self.cluster_by, *self.keys)
            if self.cluster_by
            else df
        )
        self._write("base", version, derive(clustered, change="'insert'"))

    def merge(
        self,
        df: DataFrame,
        version: int,
        deletes: DataFrame | None = None,
        is_new: str = "false",
    ) -> DataFrame:
        """Upsert `df`, delete the keys in `deletes`, and return the upserted rows as written.

        Keys must be unique within a merge. `is_new` is a SQL predicate for rows whose key is known
        never to have been stored; those rows can be read without a shuffle.
        """
        self.require_not_ahead_of(version)
        _, change_versions = self._needed_parts(version)
        if len(change_versions) >= self.compact_after:
            self.write_base(self.read(before=version), change_versions[-1])
        changes = [
            df.selectExpr(*self._columns, f"IF({is_new}, 'insert', 'upsert') AS change")
        ]
        if deletes is not None:
            changes.append(
                deletes.selectExpr(*map(column, self.keys), "'delete' AS change")
            )
        return self._surviving(self._write("changes", version, stack(changes)))

    def read(self, before: float = inf) -> DataFrame:
        """Return the current rows, or the snapshot just before the given version."""
        base_versions, change_versions = self._needed_parts(before)
        log = self._read_log(base_versions, change_versions)
        if len(base_versions) + len(change_versions) <= 1:
            return self._surviving(log)

        mutations = self._read_log([], change_versions).filter("change <> 'insert'")
        # A key has at most one row per merge since the base, which bounds each window partition.
        keys = ", ".join(map(column, self.keys))
        row_number = (
            f"row_number() OVER (PARTITION BY {keys} ORDER BY {_VERSION_COLUMN} DESC)"
        )
        latest = derive(mutations, _age=row_number).filter("_age = 1")
        changed_keys = broadcast_if_small(mutations.select(*self.keys))
        unchanged = log.filter("change = 'insert'").join(
            changed_keys, list(self.keys), "left_anti"
        )
        return self._surviving(stack([latest, unchanged]))

    def history(self, before: int) -> DataFrame:
        """Scan the rows stored before a version without a shuffle. May include superseded rows."""
        return self._surviving(self._read_log(*self._needed_parts(before)))

    @property
    def _columns(self) -> list[str]:
        return [column(name) for name in self.schema]

    def _surviving(self, log: DataFrame) -> DataFrame:
        return log.filter("change <> 'delete'").selectExpr(*self._columns)

    def _write(self, folder: str, version: int, df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df
        return self.store.replace_part(
            f"{self.name}/{folder}", _VERSION_COLUMN, version, sorted_df
        )

    def _read_log(
        self, base_versions: Sequence[int], change_versions: Sequence[int]
    ) -> DataFrame:
        schema = {**self.schema, "change": "string", _VERSION_COLUMN: "bigint"}
        dfs = [
            self.store.read_parts(
                f"{self.name}/{folder}", _VERSION_COLUMN, versions, to_ddl(schema)
            )
            for folder, versions in (
                ("base", base_versions),
                ("changes", change_versions),
            )
            if versions
        ]
        return stack(dfs) if dfs else literal_table(self.store.spark, schema, [])

    def _needed_parts(self, before: float) -> tuple[list[int], list[int]]:
        """Return the latest base version, if any, and later change versions, all below `before`."""
        base_versions = self.store.parts(
            f"{self.name}/base", _VERSION_COLUMN, below=before
        )[-1:]
        since = max(base_versions, default=-inf)
        return base_versions, self.store.parts(
            f"{self.name}/changes", _VERSION_COLUMN, since, before
        )
