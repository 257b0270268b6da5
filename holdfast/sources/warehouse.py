"""Published tables stored as plain Parquet, with atomic commits that protect against failed jobs.

Each write goes to a new versioned directory and is visible only once its commit marker exists::

    serving/customer_360/00000001-snapshot/party_id_bucket_of_2=0/part-*.parquet
    serving/customer_360/00000001-snapshot/party_id_bucket_of_2=1/part-*.parquet
    serving/customer_360/00000002-replace/party_id_bucket_of_2=1/part-*.parquet
    serving/customer_360/_committed/00000001-snapshot
    serving/customer_360/_committed/00000002-replace

A table consists of its latest snapshot and any later appends. Replacing rows by key rewrites the
affected buckets (copy-on-write), and a rewritten bucket supersedes all its earlier directories, so
a read is always a plain scan. Nothing is overwritten or deleted: concurrent readers are unaffected,
and a table can be rebuilt from itself. Each table supports one writer at a time.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.sources.buckets import BucketSpec, choose_bucket_count
from holdfast.sources.filesystem import Folder
from holdfast.sources.tables import empty_table

# A table is due for compaction after this many commits: one day at one commit every 20 minutes.
COMMITS_PER_FOLD = 72

_COMMIT_MARKER_DIR = "_committed"
# A "fold" commit is a replace that also compacts the table by rewriting all buckets.
_SNAPSHOT = "snapshot"
_APPEND = "append"
_REPLACE = "replace"
_FOLD = "fold"

Schema = StructType | str


class MissingTable(Exception):
    """Raised when a job requires a table that has not been published."""


class _Commit(NamedTuple):
    folder: str
    number: int
    kind: str
    batch: str | None = None

    @classmethod
    def named(cls, table: str, name: str) -> _Commit:
        version, *kind_and_batch = name.split("-", 2)
        return cls(f"{table}/{name}", int(version), *kind_and_batch)


class Warehouse:
    """Reads and writes the tables that jobs publish under one root directory.

    Writes with a ``batch_label`` are idempotent. Within a bucket, rows are sorted by the ``order``
    columns, or by the bucket key if none are given.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        # Commits are immutable, so their directory listings and schemas can be cached.
        self._listings: dict[_Commit, tuple[BucketSpec | None, set[int]]] = {}
        self._schemas: dict[_Commit, StructType] = {}
        self._last_versions: Mapping[str, int] = {}

    def at(self, versions: Mapping[str, int]) -> Warehouse:
        """Return a time-travel view that reads the given tables as of the given versions."""
        view = copy.copy(self)
        view._last_versions = versions
        return view

    def publish(
        self,
        table: str,
        df: DataFrame,
        batch_label: str | None = None,
        buckets: int | None = None,
        key: str = "party_id",
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with a new snapshot and return the written rows.

        If ``buckets`` (a power of two) is given, rows are hash-bucketed by ``key`` into that many
        directories. The table then stays bucketed, and its bucket count increases as it grows.
        """
        bucket_spec = BucketSpec(key, buckets) if buckets else self._layout(table)
        if bucket_spec and not buckets:
            bucket_spec = BucketSpec(bucket_spec.key, self.fitting_buckets(table))
        return self._rows_of(
            self._write(table, _SNAPSHOT, batch_label, df, bucket_spec, order),
            df.schema,
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        batch_label: str | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows atomically and return the appended rows."""
        commit = self._write(
            table, _APPEND, batch_label, df, self._layout(table), order
        )
        return self._rows_of(commit, df.schema)

    def replace(
        self,
        table: str,
        keys: KeySet | DataFrame,
        df: DataFrame,
        batch_label: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Replace the rows matching ``keys`` with ``df``, whose rows must all match those keys.

        Only the affected buckets of the first key column are read and rewritten. A table that is
        not yet bucketed by that column, or is due for compaction, is rewritten in full.

        For a large key set, unchanged rows in the affected buckets are not shuffled, and new rows
        go to a separate file in each bucket. A large key set that touches every bucket gains
        nothing from bucketing, so unless ``order`` is given, an unbucketed table stays unbucketed
        until a replace with fewer keys.
        """
        keys = KeySet.of(keys)
        bucket_spec = self._layout(table)
        can_skip_bucketing = (
            not bucket_spec and not order and self.exists(table) and keys.has_many
        )
        if (
            bucket_spec
            and bucket_spec.key == keys.columns[0]
            and not self.is_due(table)
        ):
            kind, slots = _REPLACE, keys.slots
        else:
            kind = _FOLD
            slots = None
            bucket_spec = BucketSpec(keys.columns[0], self.fitting_buckets(table))
        if (
            can_skip_bucketing
            and len(bucket_spec.holding(keys.slots)) == bucket_spec.count
        ):
            bucket_spec = None
        if is_repartitioned := kind == _REPLACE and keys.has_many:
            df = bucket_spec.gather(df)
        if self.exists(table):
            df = union_by_name([keys.drop(self.read(table, slots=slots)), df])
        self._write(
            table, kind, batch_label, df, bucket_spec, order, slots, is_repartitioned
        )

    def compact(self, table: str, buckets: int | None = None) -> DataFrame:
        """Compact the table into a single snapshot of evenly sized files."""
        bucket_spec = self._layout(table)
        df = self.read(table)
        if bucket_spec:
            return self.publish(table, df, buckets=buckets, key=bucket_spec.key)
        return self.publish(table, df.hint("rebalance"), buckets=buckets)

    def publish_files(
        self, name: str, write_fn: Callable[[str], None], note: str = ""
    ) -> str:
        """Call ``write_fn`` with a new path, commit its output as a snapshot, and return the path.

        ``note`` is stored as the batch label and can be read back with ``last_batch``.
        """
        return self.folder.path(self._commit(name, _SNAPSHOT, note, write_fn).folder)

    def read(
        self,
        table: str,
        schema: Schema | None = None,
        slots: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's current contents. If a schema is given, a missing table reads as empty.

        If the keys' hash ``slots`` are given, buckets that contain none of them are pruned.
        """
        if schema is not None and not self.exists(table):
            return empty_table(self.spark, schema)
        return self._scan(self.paths(table, slots), schema or self._schema(table))

    def lookup(
        self, table: str, keys: KeySet, schema: Schema | None = None
    ) -> DataFrame:
        """Return the rows matching the keys, pruning buckets if the table is bucketed by them."""
        bucket_spec = self._layout(table)
        slots = (
            keys.slots if bucket_spec and bucket_spec.key == keys.columns[0] else None
        )
        return keys.pick(self.read(table, schema, slots))

    def appended_since(
        self, table: str, version: int, schema: Schema
    ) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if a later commit isn't an append."""
        new_commits = [
            commit for commit in self._commits(table) if commit.number > version
        ]
        if any(commit.kind != _APPEND for commit in new_commits):
            return None
        return self._scan(
            [self.folder.path(commit.folder) for commit in new_commits], schema
        )

    def rewritten_since(
        self, table: str, version: int, schema: Schema
    ) -> list[DataFrame]:
        """Return two DataFrames: the ``parts`` removed since ``version``, and those added."""
        old_parts = self.parts(table, version)
        new_parts = self.parts(table)
        removed_and_added = (
            sorted(map(self.folder.path, diff))
            for diff in (old_parts - new_parts, new_parts - old_parts)
        )
        return [self._scan(paths, schema) for paths in removed_and_added]

    def parts(self, table: str, version: int | None = None) -> set[str]:
        """Return the leaf directories of the current or given version that still exist."""
        leaf_paths = []
        for commit, paths in self._live_folders(table, version=version):
            bucket_spec, bucket_ids = self._listing(commit)
            if bucket_spec and paths == [self.folder.path(commit.folder)]:
                leaf_paths += [
                    f"{paths[0]}/{bucket_spec.folder(bucket_id)}"
                    for bucket_id in bucket_ids
                ]
            elif bucket_spec or self.folder.exists(commit.folder):
                leaf_paths += paths
        return {path.removeprefix(self.folder.path("")) for path in leaf_paths}

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits(table))

    def require(self, table: str) -> None:
        """Raise ``MissingTable`` if the table does not exist."""
        if not self.exists(table):
            raise MissingTable(f"{table} has not been published in {self.folder.root}")

    def version(self, table: str) -> int:
        """Return the table's version, which increases with each commit and is 0 before any."""
        return max((commit.number for commit in self._commits(table)), default=0)

    def snapshot_version(self, table: str) -> int:
        """Return the version of the table's latest snapshot."""
        return max(
            (c.number for c in self._commits(table) if c.kind == _SNAPSHOT), default=0
        )

    def has_written(self, table: str, batch_label: str) -> bool:
        """Return whether the given batch has been committed."""
        return any(commit.batch == batch_label for commit in self._commits(table))

    def last_batch(self, table: str) -> str | None:
        """Return the most recently committed batch label, if any."""
        return next(
            (commit.batch for commit in self._commits(table)[::-1] if commit.batch),
            None,
        )

    def is_due(self, table: str) -> bool:
        """Return whether the table has accumulated enough commits to need compaction."""
        return len(self._live_commits(table)) >= COMMITS_PER_FOLD

    def fitting_buckets(self, table: str) -> int:
        """Return the target bucket count for the table's size, never below its current count."""
        base_commits = [
            commit for commit in self._live_commits(table) if commit.kind != _REPLACE
        ]
        bucket_spec = self._layout(table)
        size_bytes = sum(self.folder.size(c.folder) for c in base_commits)
        return max(
            choose_bucket_count(size_bytes), bucket_spec.count if bucket_spec else 1
        )

    def tables(self, layer: str) -> list[str]:
        """List the names of the tables and artifacts published in a layer, such as ``serving``."""
        return [
            name for name in self.folder.names(layer) if self.exists(f"{layer}/{name}")
        ]

    def paths(self, table: str, slots: Collection[int] | None = None) -> list[str]:
        """Return the table's live directories, oldest first, optionally pruned to ``slots``."""
        self.require(table)
        return [path for _, paths in self._live_folders(table, slots) for path in paths]

    def superseded(self, table: str) -> list[str]:
        """Return the directories superseded by later commits, which new readers never open."""
        live_paths = set(self.paths(table))
        commits = self._live_commits(table)
        folders = [f"{table}/{name}" for name in self.folder.names(table)]
        folders = [folder for folder in folders if folder < commits[0].folder]
        for commit in commits:
            if self.folder.path(commit.folder) not in live_paths:
                bucket_spec, bucket_ids = self._listing(commit)
                folders += [
                    f"{commit.folder}/{bucket_spec.folder(n)}"
                    for n in sorted(bucket_ids)
                ]
        return [
            path for path in map(self.folder.path, folders) if path not in live_paths
        ]

    def _commits(self, table: str) -> list[_Commit]:
        commits = (
            _Commit.named(table, name)
            for name in self.folder.names(f"{table}/{_COMMIT_MARKER_DIR}")
        )
        return [
            c for c in commits if c.number <= self._last_versions.get(table, math.inf)
        ]

    def _live_commits(self, table: str, version: int | None = None) -> list[_Commit]:
        commits = [
            c for c in self._commits(table) if version is None or c.number <= version
        ]
        full_write_indices = [
            i for i, commit in enumerate(commits) if commit.kind in (_SNAPSHOT, _FOLD)
        ]
        return commits[max(full_write_indices, default=0) :]

    def _live_folders(
        self,
        table: str,
        slots: Collection[int] | None = None,
        version: int | None = None,
    ) -> list[tuple[_Commit, list[str]]]:
        live_folders, rewritten_ids = [], set()
        commits = self._live_commits(table, version)
        bucket_spec = self._listing(commits[0])[0] if commits else None
        for commit in reversed(commits):
            path = self.folder.path(commit.folder)
            if not bucket_spec:
                live_folders.append((commit, [path]))
                continue
            _, bucket_ids = self._listing(commit)
            if (
                selected_ids := (
                    bucket_ids
                    if slots is None
                    else bucket_ids & bucket_spec.holding(slots)
                )
                - rewritten_ids
            ):
                bucket_paths = [
                    f"{path}/{bucket_spec.folder(bucket_id)}"
                    for bucket_id in sorted(selected_ids)
                ]
                live_folders.append(
                    (commit, [path] if selected_ids == bucket_ids else bucket_paths)
                )
            if commit.kind == _REPLACE:
                rewritten_ids |= bucket_ids
        return live_folders[::-1]

    def _layout(self, table: str) -> BucketSpec | None:
        commits = self._live_commits(table)
        return self._listing(commits[0])[0] if commits else None

    def _listing(self, commit: _Commit) -> tuple[BucketSpec | None, set[int]]:
        if commit not in self._listings:
            self._listings[commit] = BucketSpec.among(self.folder.names(commit.folder))
        return self._listings[commit]

    def _schema(self, table: str) -> StructType:
        commit, paths = self._live_folders(table)[-1]
        if commit not in self._schemas:
            bucket_spec, bucket_ids = self._listing(commit)
            sample_path = (
                f"{paths[0]}/{bucket_spec.folder(min(bucket_ids))}"
                if bucket_spec
                else paths[0]
            )
            self._schemas[commit] = self._scan([sample_path]).schema
        return self._schemas[commit]

    def _rows_of(self, commit: _Commit, schema: Schema) -> DataFrame:
        return self._scan([self.folder.path(commit.folder)], schema)

    def _scan(self, paths: list[str], schema: Schema | None = None) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def _write(
        self,
        table: str,
        kind: str,
        batch_label: str | None,
        df: DataFrame,
        bucket_spec: BucketSpec | None,
        order: Sequence[str],
        slots: Collection[int] | None = None,
        is_repartitioned: bool = False,
    ) -> _Commit:
        def write_files(path: str) -> None:
            if bucket_spec:
                repartitioned_df = df if is_repartitioned else bucket_spec.gather(df)
                bucket_spec.write(
                    repartitioned_df, Folder(self.spark, path), order, slots
                )
            else:
                (df.sortWithinPartitions(*order) if order else df).write.parquet(path)

        if batch_label and (
            existing_commits := [
                c for c in self._commits(table) if c.batch == batch_label
            ]
        ):
            return existing_commits[0]
        commit = self._commit(table, kind, batch_label, write_files)
        self._schemas[commit] = df.schema
        return commit

    def _commit(
        self,
        table: str,
        kind: str,
        batch_label: str | None,
        write_fn: Callable[[str], None],
    ) -> _Commit:
        # Uncommitted directories keep their versions, so a retry never reuses a failed write's path.
        prefixes = [name.partition("-")[0] for name in self.folder.names(table)]
        latest_version = max(
            [self.version(table), *(int(n) for n in prefixes if n.isdigit())]
        )
        name = (
            f"{latest_version + 1:08d}-{kind}-{batch_label}"
            if batch_label
            else f"{latest_version + 1:08d}-{kind}"
        )
        write_fn(self.folder.path(f"{table}/{name}"))
        self.folder.create(f"{table}/{_COMMIT_MARKER_DIR}/{name}")
        return _Commit.named(table, name)
