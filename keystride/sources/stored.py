"""A merge-on-read Parquet table with atomic commits.

Each commit uses standard Spark writes to a new subdirectory and becomes visible once the last write
creates the ``_SUCCESS`` marker. Files are never overwritten, so a failed writer leaves the table unchanged
and previously read DataFrames stay valid until the table is purged. Other engines cannot read this
layout; use ``keystride.sources.published`` to export it as a regular table.
"""

import logging
import re
import uuid
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring_index, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from keystride.functions.names import columns
from keystride.functions.tuples import key_tuple
from keystride.plans.joins import HotKeyFinder, hot_key_hashes, lookup_join
from keystride.session import eager_shuffle_cleanup
from keystride.sources.scratch import ManagedDirectory, glob_paths, read_text

logger = logging.getLogger(__name__)

_COMMIT = "commit_id"
_HIDDEN_BY = "_hidden_by"
_APPEND = "append"
_UPSERT = "upsert"
_DELETE = "delete"
_REPLACE = "replace"
# File in a replace commit's directory that lists the tags of all the commits it supersedes.
_TAGS = "_tags"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Commit(NamedTuple):
    number: str
    kind: str
    writer: str
    tag: str

    @property
    def folder(self) -> str:
        return f"{_COMMIT}={'-'.join(self)}"


class StoredTable:
    """A Parquet table stored as a sequence of commits under ``path``.

    ``schema`` defaults to that of the first DataFrame written. ``key`` is required for ``insert_new``,
    ``upsert`` and ``delete``. A write with a ``tag`` is committed at most once, which makes retried
    loads and replayed micro-batches idempotent. Appends may run concurrently; all other writes
    assume a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.partition_by = partition_by
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._made: dict[_Commit, ManagedDirectory] = {}
        self._seen_complete: set[_Commit] = set()
        # Commits are immutable, so all reads of the commits being compacted can reuse the same hot keys.
        self._hot_key_finders: dict[tuple[_Commit, ...], HotKeyFinder] = {}

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return (self._schema or self._stored_schema(self._current_commits())).names

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._current_commits())

    def changes(self) -> set[str]:
        """Return identifiers for the active commits. If they are unchanged, so is the data."""
        return {commit.folder for commit in self._current_commits()}

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return tag in self._tags(self._current_commits())

    def read(
        self,
        where: Column | None = None,
        key_filter: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current snapshot, with both filters pushed down to the scan.

        ``key_filter`` may reference only key columns, which lets it prune upserts and deletes too. The same
        applies to ``among``, a DataFrame with a subset of the key columns that filters the scan by semi join.
        """
        active_commits = self._current_commits()
        self._schema = self._schema or self._stored_schema(active_commits)
        where, key_filter = (
            lit(True) if condition is None else condition
            for condition in (where, key_filter)
        )

        def scan(commits: Sequence[_Commit]) -> DataFrame:
            rows = self._scan(commits).filter(key_filter)
            if among is None:
                return rows
            lookup_keys = among.select(key_tuple(among.columns).alias("_wanted"))
            return rows.join(
                lookup_keys, key_tuple(among.columns) == col("_wanted"), "left_semi"
            )

        def scan_data_rows(commits: Sequence[_Commit]) -> DataFrame:
            return scan(
                [commit for commit in commits if commit.kind != _DELETE]
            ).filter(where)

        superseding_commits, split_index = _find_superseding_commits(active_commits)
        rows = scan_data_rows(active_commits[split_index:])
        if superseding_commits:
            self._require_key()
            keys = scan(superseding_commits).select(*columns(self.key), _COMMIT)
            latest_versions = keys.groupBy(*columns(self.key)).agg(
                F.max(_COMMIT).alias(_HIDDEN_BY)
            )
            older_df = scan_data_rows(active_commits[:split_index])
            find_hot = self._hot_key_finders.get(tuple(active_commits))
            older_df = lookup_join(
                older_df,
                latest_versions,
                self.key,
                "left",
                sized_by=keys,
                find_hot=find_hot,
            )
            is_visible = col(_HIDDEN_BY).isNull() | (col(_COMMIT) >= col(_HIDDEN_BY))
            rows = rows.unionByName(older_df.filter(is_visible).drop(_HIDDEN_BY))
        return rows.select(*columns(self._schema.names))

    def read_change(self, tag: str) -> DataFrame:
        """Return the rows written by the commit with this tag."""
        return self._scan(
            self._completed([commit for commit in self._begun() if commit.tag == tag])
        ).drop(_COMMIT)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows to the table."""
        self._commit(_APPEND, [rows], tag)

    def insert_new(self, rows: DataFrame, within: Column | None = None) -> None:
        """Insert rows whose key is not in the table yet. Only existing rows matching ``within`` are checked."""
        self._require_key()
        if self.exists() and not (existing_df := self.read(within)).isEmpty():
            keys = existing_df.select(*columns(self.key))
            rows = lookup_join(
                rows, keys.distinct(), self.key, "left_anti", sized_by=keys
            )
        self.append(rows)

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert rows, replacing existing rows with the same key. Only the new rows are written."""
        self._require_key()
        self._commit(_UPSERT, [rows], tag)

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows matching these keys. Only the keys are written, as tombstones."""
        self._require_key()
        if self.exists():
            self._commit(_DELETE, [keys.select(*columns(self.key))], "")

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        self._commit(_REPLACE, [rows], tag)

    def compact(
        self, above: int = 1, passes: int = 1, find_hot: HotKeyFinder | None = None
    ) -> None:
        """Rewrite the table as a single commit if it has more than ``above`` active commits.

        Merging many upserted or deleted keys shuffles all rows. With multiple ``passes``, each scans the table
        but shuffles only one hash bucket of keys, which reduces peak shuffle disk usage.
        All passes get their hot keys from a single sample, or from ``find_hot``.
        """
        bucket_filters = self._key_shares(passes)
        commits = self._current_commits()
        if len(commits) > above:
            self._hot_key_finders = {
                tuple(commits): find_hot
                or cache(lambda: self._sample_hot_keys(commits, passes))
            }
            with eager_shuffle_cleanup(self.spark):
                self._commit(
                    _REPLACE,
                    [self.read(key_filter=predicate) for predicate in bucket_filters],
                    "",
                )

    def compact_when_doubled(self, above: int) -> None:
        """Compact once the commits since the last compaction outnumber both ``above`` and all earlier commits.

        For an append-only table, the total cost is roughly one full rewrite regardless of the number of commits.
        """
        if active_commits := self._current_commits():
            self.compact(max(above, int(active_commits[0].number)))

    def purge(self, passes: int = 1) -> list[str]:
        """Reclaim storage used by deleted and replaced rows. Invalidates previously read DataFrames.

        Compacts the table in ``passes`` passes, then deletes the superseded directories this instance wrote.
        Directories from earlier runs are not owned by this instance, so they are returned instead of deleted.
        """
        self.compact(passes=passes)
        active_commits = self._current_commits()
        for commit in [commit for commit in self._made if commit not in active_commits]:
            self._made.pop(commit).remove()
        return self.superseded_folders()

    def superseded_folders(self) -> list[str]:
        """Return obsolete commit directories, for cleanup under the owner's retention policy."""
        bases = [
            commit for commit in self._current_commits() if commit.kind == _REPLACE
        ]
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._begun()
            if bases and commit < bases[0]
        ]

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"this needs a key, and {self.path} was opened without one"
            )

    def _key_shares(self, count: int) -> list[Column]:
        """Return ``count`` hash bucket filters. Every key, including null keys, matches exactly one."""
        if count < 1:
            raise ValueError(f"a table is rewritten in at least one pass, not {count}")
        if count == 1:
            return [lit(True)]
        self._require_key()
        return [
            pmod(xxhash64(*columns(self.key)), count) == bucket
            for bucket in range(count)
        ]

    def _sample_hot_keys(
        self, active_commits: Sequence[_Commit], passes: int
    ) -> list[int]:
        """Return hot key hashes for the older rows that a read joins against later upserts and deletes."""
        _, split_index = _find_superseding_commits(active_commits)
        older_commits = [
            commit for commit in active_commits[:split_index] if commit.kind != _DELETE
        ]
        return hot_key_hashes(self._scan(older_commits), self.key, passes)

    def _commit(self, kind: str, parts: Sequence[DataFrame], tag: str) -> None:
        if not re.fullmatch(r"[\w-]*", tag, re.ASCII):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        commits = self._current_commits()
        if tag and tag in self._tags(commits):
            return
        if self._schema is None:
            self._schema = (
                self._stored_schema(commits)
                if commits
                else parts[0].schema.toNullable()
            )
        commit_num = int(commits[-1].number) + 1 if commits else 1
        commit = _Commit(f"{commit_num:09d}", kind, uuid.uuid4().hex[:12], tag)
        commit_dir = self._made[commit] = ManagedDirectory(
            self.spark, f"{self.path}/{commit.folder}"
        )
        if kind == _REPLACE:
            commit_dir.write_text(_TAGS, "\n".join(sorted(self._tags(commits))))
        for part_num, rows in enumerate(parts, 1):
            writer = rows.to(self._schema).write.option(
                _MARK_SUCCESS, part_num == len(parts)
            )
            writer.parquet(
                commit_dir.path, mode="append", partitionBy=self.partition_by
            )

    def _begun(self) -> list[_Commit]:
        """Return all commits in order, including incomplete ones, using a single directory listing."""
        commit_dirs = glob_paths(self.spark, f"{self.path}/{_COMMIT}=*")
        return sorted(
            _Commit(*commit_dir.rpartition("=")[2].split("-", 3))
            for commit_dir in commit_dirs
        )

    def _completed(self, commits: Sequence[_Commit]) -> list[_Commit]:
        """Return the commits that have a ``_SUCCESS`` marker. Positive results are cached."""
        for commit in set(commits) - self._seen_complete:
            if glob_paths(self.spark, f"{self.path}/{commit.folder}/_SUCCESS"):
                self._seen_complete.add(commit)
        return [commit for commit in commits if commit in self._seen_complete]

    def _current_commits(self) -> list[_Commit]:
        """Return the active commits: all completed commits from the latest replace onward."""
        commits = self._begun()
        newest_first = reversed(list(enumerate(commits)))
        start = next(
            (
                i
                for i, commit in newest_first
                if commit.kind == _REPLACE and self._completed([commit])
            ),
            0,
        )
        return self._completed(commits[start:])

    def _tags(self, active_commits: Sequence[_Commit]) -> set[str]:
        tags = {commit.tag for commit in active_commits if commit.tag}
        if active_commits and active_commits[0].kind == _REPLACE:
            tags.update(
                read_text(
                    self.spark, f"{self.path}/{active_commits[0].folder}/{_TAGS}"
                ).split()
            )
        return tags

    def _stored_schema(self, commits: Sequence[_Commit]) -> StructType:
        if not commits:
            raise LookupError(
                f"nothing is stored under {self.path}, and no schema was declared for it"
            )
        return self.spark.read.parquet(f"{self.path}/{commits[-1].folder}").schema

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read the rows of the given commits, adding the commit number as a column."""
        if self._schema is None:
            self._schema = self._stored_schema(commits)
        reader = self.spark.read.schema(
            StructType([*self._schema, StructField(_COMMIT, StringType())])
        )
        if commits:
            reader = reader.option("basePath", self.path)
        rows = reader.parquet(*[f"{self.path}/{commit.folder}" for commit in commits])
        return rows.withColumn(_COMMIT, substring_index(_COMMIT, "-", 1).cast("int"))


def _find_superseding_commits(
    active_commits: Sequence[_Commit],
) -> tuple[list[_Commit], int]:
    """Return the commits that can supersede earlier rows, and the index of the last one.

    Rows from that index onward can be read without a join.
    """
    superseding_commits = [
        commit for commit in active_commits[1:] if commit.kind in (_UPSERT, _DELETE)
    ]
    return superseding_commits, (
        active_commits.index(superseding_commits[-1]) if superseding_commits else 0
    )


def quarantine(
    rows: DataFrame, table: StoredTable, description: str, tag: str = ""
) -> int:
    """Append rejected rows to ``table``, log a warning if there are any, and return the row count."""
    tag = tag or uuid.uuid4().hex
    table.append(rows, tag)
    count = table.read_change(tag).count()
    if count:
        logger.warning("%d %s; see %s", count, description, table.path)
    return count
