"""Versioned output tables with atomic commits, so that a failed job can be retried safely.

A table is a directory with one Parquet subdirectory per write. A write is committed once Spark
creates its `_SUCCESS` marker, so readers ignore partial output. Files are never rewritten or
deleted, and an update writes only the changed rows. Concurrent writers are not supported.

To use a table format that supports MERGE, only `VersionedTable` needs to be replaced.
"""

import re
import uuid
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tieout.operators.columns import union_by_name
from tieout.operators.skew import join_aggregate
from tieout.workspace import list_folder, is_file

# Compact the table into a new snapshot after this many replace commits to keep reads cheap.
REPLACEMENTS_PER_SNAPSHOT = 50

_COMMIT_NAME_PATTERN = re.compile(r"\d+_(snapshot|append|replace)_")


class _Commit(NamedTuple):
    """Commit metadata, as encoded in the commit's directory name."""

    number: str
    mode: str
    attempt: str
    label: str = ""


class VersionedTable:
    """A table at `path` that supports `replace` if it has `keys`, and `append` otherwise.

    Keys must be non-null. A `label` is an idempotency key: a labeled write commits at most once.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = None
        self._writes = self._finished_writes()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes)

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {commit.label for commit in self._writes if commit.label}

    def overwrite(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with `rows`."""
        self._write("snapshot", rows, label)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append `rows` to the table and return them as read back from storage."""
        if self._keys:
            raise ValueError("A table with keys is changed by replacing rows")
        return self._stored([self._write("append", rows, label)])

    def replace(
        self, rows: DataFrame, label: str = "", cleared: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, superseding all existing rows whose key appears in `rows` or `cleared`."""
        if not self._keys:
            raise ValueError("Only a table with keys can replace rows")
        if not self.exists():
            self.overwrite(rows, label)
            return
        changes = rows.selectExpr("*", "false AS _cleared")
        if cleared is not None:
            tombstones = cleared.selectExpr(*self._keys, "true AS _cleared").distinct()
            changes = union_by_name(changes, tombstones)
        version = lit(self._next_number()).alias(
            "_version", metadata={"keys": self._keys}
        )
        self._write("replace", changes.select("*", version), label)
        if len(self._since_snapshot()) > REPLACEMENTS_PER_SNAPSHOT:
            self.overwrite(self.read())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes don't affect the result."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self._path}")
        commits = self._since_snapshot()
        df = self._stored(commits)
        if commits[-1].mode != "replace":
            return df
        keys = df.schema["_version"].metadata["keys"]
        latest = (
            self._stored(commits[1:])
            .groupBy(*keys)
            .agg(F.max("_version").alias("_latest"))
        )
        return (
            join_aggregate(df, latest, keys, "left")
            .filter("_version <=> _latest AND _cleared IS NOT TRUE")
            .select(*df.drop("_version", "_cleared").columns)
        )

    def _finished_writes(self) -> list[_Commit]:
        """Return the committed writes, using one directory listing regardless of history length.

        A version is allocated only after the previous one has committed, so `_SUCCESS` is checked
        only for the latest version and for versions with multiple attempts.
        """
        names = list_folder(self._spark, self._path)
        commits = [
            _Commit(*name.split("_", 3))
            for name in names
            if _COMMIT_NAME_PATTERN.match(name)
        ]
        attempts = Counter(int(commit.number) for commit in commits)

        def is_committed(commit: _Commit) -> bool:
            known_committed = (
                attempts[int(commit.number)] == 1 and int(commit.number) + 1 in attempts
            )
            return known_committed or is_file(
                self._spark, f"{self._folder(commit)}/_SUCCESS"
            )

        return list(filter(is_committed, commits))

    def _write(self, mode: str, rows: DataFrame, label: str) -> _Commit:
        if label in self.labels():
            return next(commit for commit in self._writes if commit.label == label)
        commit = _Commit(
            f"{self._next_number():08d}", mode, uuid.uuid4().hex[:12], label
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(commit))
        self._writes.append(commit)
        self._schema = rows.schema
        return commit

    def _stored(self, commits: Sequence[_Commit]) -> DataFrame:
        if self._schema is None:
            self._schema = self._spark.read.parquet(
                self._folder(self._writes[-1])
            ).schema
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, commits)
        )

    def _since_snapshot(self) -> list[_Commit]:
        snapshot_indices = [
            i for i, commit in enumerate(self._writes) if commit.mode == "snapshot"
        ]
        return self._writes[max(snapshot_indices, default=0) :]

    def _next_number(self) -> int:
        return int(self._writes[-1].number) + 1 if self._writes else 1

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/{'_'.join(filter(None, commit))}"


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return them as read back from storage."""
    table = VersionedTable(rows.sparkSession, path)
    table.overwrite(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a job's output table."""
    return VersionedTable(spark, path).read()
