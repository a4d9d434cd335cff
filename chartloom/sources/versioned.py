"""Versioned Parquet tables for upserts and exactly-once streaming sinks.

Each version is written to its own folder and is committed only once the write completes. An interrupted write
therefore leaves the table unchanged, and replaying a version is a no-op. Committed versions are never modified or
deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.errors import InputError
from chartloom.operators.ordered import last_per_key
from chartloom.sources.storage import (
    list_child_names,
    is_complete,
    materialize,
    estimate_size_bytes,
    write_table,
)

# After this many change sets, the next version is written as a full snapshot to keep reads cheap.
MAX_CHANGE_SETS = 16

# Spark underestimates the size of a wide table's key columns and would otherwise broadcast millions of keys.
_MAX_BROADCAST_CHANGE_BYTES = 10 << 20

_ROWS, _CHANGES = "rows", "changes"


@dataclass(frozen=True, eq=False)
class _VersionedTable:
    spark: SparkSession
    folder: str

    def latest_version(self, before: float = math.inf) -> int | None:
        """Return the latest committed version below ``before``, or ``None`` if there is none."""
        return next((version for version, _ in self._steps(before)), None)

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return any(
            is_complete(self.spark, self._path(version, kind))
            for kind in (_ROWS, _CHANGES)
        )

    def _steps(self, before: float = math.inf) -> Iterator[tuple[int, str]]:
        """Yield ``(version, kind)`` for each committed version below ``before``, newest first."""
        for name in reversed(list_child_names(self.spark, self.folder)):
            version, _, kind = name.partition("-")
            if (
                version.isdigit()
                and int(version) < before
                and is_complete(self.spark, f"{self.folder}/{name}")
            ):
                yield int(version), kind

    def _path(self, version: int, kind: str) -> str:
        return f"{self.folder}/{version:012d}-{kind}"

    def _load(
        self, commits: Sequence[tuple[int, str]], schema: StructType | str | None
    ) -> DataFrame:
        if not commits and schema is None:
            raise InputError(f"There is no table at {self.folder}.")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(*(self._path(*commit) for commit in commits))
        return df if commits else df.limit(0)


@dataclass(frozen=True, eq=False)
class AppendOnlyTable(_VersionedTable):
    """A table in which each version appends rows. Reading it before the first commit requires a ``schema``."""

    schema: StructType | str | None = None

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as ``version``, unless that version is already committed."""
        if not self.has_version(version):
            write_table(df, self._path(version, _ROWS))

    def read_version(self, version: int) -> DataFrame:
        """Read the rows appended in ``version``."""
        return self._load([(version, _ROWS)], self.schema)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the rows of all committed versions below ``before``."""
        return self._load(list(self._steps(before)), self.schema)


@dataclass(frozen=True, eq=False)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null value of ``keys``, stored as snapshots and change sets."""

    keys: Sequence[str]
    schema: StructType | str | None = None

    def upsert(
        self, df: DataFrame, version: int, delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` as ``version``, deleting any keys that are in ``delete`` but not in ``df``."""
        if self.has_version(version):
            return
        commits = self._current_steps()
        if not commits:
            write_table(df, self._path(version, _ROWS))
            return
        if commits[0][0] > version:
            raise InputError(
                f"{self.folder} is at version {commits[0][0]}, so {version} comes too late."
            )
        changes = df.withColumn("_deleted", F.lit(False))
        if delete is not None:
            changes = changes.unionByName(
                delete.selectExpr(*self.keys, "true AS _deleted"),
                allowMissingColumns=True,
            )
        if len(commits) > MAX_CHANGE_SETS:
            write_table(
                self._apply(self.read(), materialize(changes)),
                self._path(version, _ROWS),
            )
        else:
            write_table(
                changes.withColumn("_version", F.lit(version).cast("bigint")),
                self._path(version, _CHANGES),
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table as it was prior to version ``before``, or its latest state by default."""
        commits = self._current_steps(before)
        snapshot = self._load(commits[-1:], self.schema)
        if len(commits) <= 1:
            return snapshot
        change_schema = (
            StructType([*snapshot.schema])
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        changes = self._load(commits[:-1], change_schema)
        if len(commits) > 2:
            changes = last_per_key(
                changes,
                self.keys,
                [c for c in change_schema.names if c not in self.keys],
                "_version",
            )
        return self._apply(snapshot, changes)

    def _current_steps(self, before: float = math.inf) -> list[tuple[int, str]]:
        """Return ``(version, kind)`` for the latest snapshot and the change sets after it, newest first."""
        commits = []
        for version, kind in self._steps(before):
            commits.append((version, kind))
            if kind == _ROWS:
                break
        return commits

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        hinted = (
            changes.hint("merge")
            if estimate_size_bytes(changes) > _MAX_BROADCAST_CHANGE_BYTES
            else changes
        )
        unchanged = snapshot.join(hinted, list(self.keys), "left_anti").select(
            *snapshot.columns
        )
        return unchanged.unionByName(
            changes.where("NOT _deleted").select(*snapshot.columns)
        )
