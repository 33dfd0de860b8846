"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes the old table before the new one exists, and its ``append``
mode duplicates rows when a job is retried. To avoid both, each write goes to a new directory,
``<table>/_versions/table_version=N``, and is visible only once recorded in the `commit_log`. Spark
ignores that directory in a plain Parquet read, which therefore fails instead of mixing versions.

A ``full`` version replaces all earlier ones. An ``append`` or ``upsert`` is a delta containing only
new or changed rows, so write cost is proportional to batch size. A write is skipped if its label is
already committed, which makes retries idempotent. A table supports a single writer and any number
of concurrent readers. Nothing is ever renamed or deleted.
"""

from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from basketindex.skew import fits_broadcast, shuffle_partitions
from basketindex.sources.bucketed import read_bucketed, write_bucketed
from basketindex.sources.commit_log import (
    APPEND,
    FOLDED,
    FULL,
    UPSERT,
    Commit,
    CommitLog,
)
from basketindex.sources.folders import Folder

VERSION_COLUMN = "table_version"
_VERSIONS = "_versions"
_DELETED_COLUMN = "row_deleted"
# Base snapshots are sorted by slot (key bucket and hash), so Parquet statistics can prune pages.
# Above this many keys, the IN filter costs more than the pruning saves.
_SLOT, _MAX_LISTED_SLOTS = "key_slot", 2048


class Table:
    """A versioned Parquet table. Supports upserts when given a ``key`` of non-null columns.

    A keyed table's base snapshot (its latest full version) is bucketed by key and never shuffled.
    Deltas are compacted when there are more than ``compact_after`` live versions, and merged into
    the base only once they reach half its size. Unkeyed tables are partitioned by ``partition_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int = 24,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.compact_after = compact_after
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, self.path)
        self._log = CommitLog(self._folder)
        self._versions = f"{self.path}/{_VERSIONS}"
        self._schemas: dict[int, StructType] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._log.newest_first())[::-1]

    def latest(self) -> Commit | None:
        """Return the latest commit, if any."""
        return self._log.latest()

    def labelled(self, label: str) -> Commit | None:
        """Return the commit with the given label, if any."""
        return self._log.labelled(label)

    def batches(self) -> Iterator[Commit]:
        """Iterate over labelled commits, newest first."""
        return (commit for commit in self._log.newest_first() if commit.label)

    def location(self, version: int) -> str:
        """Return the path of a version's Parquet directory."""
        return f"{self._versions}/{VERSION_COLUMN}={version}"

    def superseded(self) -> list[str]:
        """Return the directories of superseded versions, for a retention job to delete."""
        live_commits = set(self._log.live())
        return [
            self.location(commit.version)
            for commit in self.commits()
            if commit not in live_commits
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of ``version``."""
        live_commits = self._log.live(version)
        if not live_commits:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if not live_commits[0].key:
            return self.scan(live_commits).drop(VERSION_COLUMN, _DELETED_COLUMN)
        return self._merged(live_commits)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return stored rows whose key appears in ``df``, which should be cached or checkpointed.

        A small batch reads only the base pages that may contain its keys. A large batch is shuffled
        to match the base's bucketing. Before the first write, the result is empty and has the
        schema of ``df``.
        """
        live_commits = self._log.live()
        return (
            self._merged(live_commits, df.select(*self.key))
            if live_commits
            else df.limit(0)
        )

    def changes_after(self, version: int) -> DataFrame:
        """Return rows appended or upserted after ``version``; 0 also includes the initial load."""
        later_commits = list(
            takewhile(lambda commit: commit.version > version, self._log.newest_first())
        )
        changes = [
            commit for commit in later_commits if commit.kind in (APPEND, UPSERT)
        ]
        if later_commits and not self._log.latest(version):
            changes.append(later_commits[-1])
        return (
            self.scan(changes[::-1]) if changes else self.scan([self.latest()]).limit(0)
        )

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the unmerged rows of the given commits, each with its ``table_version``."""
        schema = (
            self._schema(commits[-1])
            .add(_DELETED_COLUMN, BooleanType())
            .add(VERSION_COLUMN, LongType())
        )
        reader = self.spark.read.schema(schema).option("basePath", self._versions)
        return reader.parquet(*(self.location(commit.version) for commit in commits))

    def replace(self, df: DataFrame, label: str = "") -> "Table":
        """Overwrite the table with ``df``."""
        self._write(df, FULL, label)
        return self

    def append(self, df: DataFrame, label: str = "") -> "Table":
        """Append rows. For a keyed table, the caller must ensure that their keys are new."""
        if not self.latest():
            return self.replace(df, label)
        self._write(df, APPEND, label)
        return self._compact_if_due()

    def upsert(
        self, df: DataFrame, label: str = "", delete: Column | None = None
    ) -> "Table":
        """Upsert ``df``, replacing all stored rows for each of its keys.

        Rows matching the ``delete`` condition are tombstones that only remove their key.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        if not self.latest():
            return self.replace(df.filter(~is_deleted), label)
        self._write(df.withColumn(_DELETED_COLUMN, is_deleted), UPSERT, label)
        return self._compact_if_due()

    def _schema(self, commit: Commit) -> StructType:
        if commit.version not in self._schemas:
            version_df = self.spark.read.parquet(self.location(commit.version))
            self._schemas[commit.version] = version_df.schema
        fields = self._schemas[commit.version]
        return StructType(
            [field for field in fields if field.name not in (_DELETED_COLUMN, _SLOT)]
        )

    def _base(
        self, commit: Commit, key: list[str], keys_df: DataFrame | None
    ) -> DataFrame:
        """Read the base snapshot, pruning pages by key if ``keys_df`` is small enough."""
        if not commit.buckets:
            return self.scan([commit])
        schema = self._schema(commit).add(_SLOT, LongType())
        base_df = read_bucketed(
            self.spark, self.location(commit.version), schema, key, commit.buckets
        )
        if keys_df is None:
            return base_df
        typed_keys_df = keys_df.select(
            *(col(name).cast(schema[name].dataType) for name in key)
        )
        slots = typed_keys_df.select(_slot(key, commit.buckets)).take(
            _MAX_LISTED_SLOTS + 1
        )
        slot_literals = ", ".join(f"{slot}L" for (slot,) in slots) or "NULL"
        return (
            base_df.filter(f"{_SLOT} IN ({slot_literals})")
            if len(slots) <= _MAX_LISTED_SLOTS
            else base_df
        )

    def _merged(
        self, live_commits: list[Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply the deltas to the base snapshot, optionally filtering to ``keys_df``."""
        key = live_commits[0].key.split("-")
        columns = self._schema(live_commits[-1]).names
        base_df = self._base(live_commits[0], key, keys_df)
        if keys_df is not None:
            keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
            base_df = base_df.join(keys_df, key, "left_semi")
        if len(live_commits) == 1:
            return base_df.select(*columns)
        delta_df = self.scan(live_commits[1:])
        delta_df = (
            delta_df if keys_df is None else delta_df.join(keys_df, key, "left_semi")
        )
        latest_df = _get_latest_per_key(delta_df, key).filter(
            f"{_DELETED_COLUMN} IS NOT TRUE"
        )
        return latest_df.select(*columns).union(
            base_df.join(delta_df, key, "left_anti").select(*columns)
        )

    def _compact_if_due(self) -> "Table":
        """Compact the latest versions if more than ``compact_after`` are live.

        Compaction extends backwards until it reaches a version over twice their combined size.
        This limits write amplification: a row is rewritten only once the data has grown by half.
        """
        live_commits = self._log.live() if self.key else []
        if len(live_commits) <= self.compact_after:
            return self
        sizes = [
            Folder(self.spark, self.location(commit.version)).size()
            for commit in live_commits
        ]
        start = (len(live_commits) - 1) // 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._schemas.clear()
        if start == 0:
            return self.replace(self._merged(live_commits))
        compacted_df = _get_latest_per_key(
            self.scan(live_commits[start:]), self.key
        ).drop(VERSION_COLUMN)
        self._write(compacted_df, FOLDED, "", live_commits[start].replaces_from)
        return self

    def _write(
        self, df: DataFrame, kind: str, label: str, replaces_from: int = 0
    ) -> None:
        if label and self.labelled(label):
            return
        key = "-".join(self.key)
        latest_commit = self.latest()
        if kind != FULL and latest_commit.key != key:
            raise ValueError(
                f"{self.path} has the key {latest_commit.key!r}, not {key!r}"
            )

        version = latest_commit.version + 1 if latest_commit else 1
        while self._folder.contains(f"{_VERSIONS}/{VERSION_COLUMN}={version}"):
            version += 1
        num_buckets = self._write_files(
            df, self.location(version), bool(key) and kind == FULL
        )
        if self.latest() != latest_commit:
            raise RuntimeError(f"another job wrote to {self.path} in the meantime")
        replaces_from = 1 if kind == FULL else replaces_from or version
        self._log.add(Commit(version, replaces_from, kind, num_buckets, key, label))
        self._schemas[version] = df.schema

    def _write_files(self, df: DataFrame, location: str, is_base: bool) -> int:
        """Write a version's data files and return the bucket count, or 0 if unbucketed."""
        num_buckets = shuffle_partitions(self.spark) if is_base else 0
        if is_base:
            with_slot_df = df.withColumn(_SLOT, _slot(self.key, num_buckets))
            write_bucketed(
                with_slot_df, location, self.key, num_buckets, [_SLOT, *self.key]
            )
        else:
            df.write.parquet(location, "errorifexists", self.partition_by)
        if (is_base or self.partition_by) and not Folder(
            self.spark, location
        ).has_data():
            # Empty bucketed or partitioned writes create no files, but schema inference needs one.
            df.limit(0).write.parquet(location, "append")
            return 0
        return num_buckets


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the :class:`Table` at ``path``, falling back to plain Parquet if it has no commits."""
    table = Table(spark, path)
    return table.read() if table.latest() else spark.read.parquet(path)


def _slot(key: Sequence[str], num_buckets: int) -> Column:
    bucket_id = pmod(F.hash(*key), lit(num_buckets)).cast("bigint")
    return shiftleft(bucket_id, 32) + shiftrightunsigned(xxhash64(*key), 32)


def _get_latest_per_key(delta_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest version that contains the key."""
    with_latest_df = delta_df.withColumn(
        "newest_version", F.max(VERSION_COLUMN).over(Window.partitionBy(*key))
    )
    return with_latest_df.filter(f"{VERSION_COLUMN} = newest_version").drop(
        "newest_version"
    )
