"""Crawls that reconcile a target table with its source.

The source-to-target diff shrinks as a repair progresses, so the work list is computed once, persisted
under the job name and reused on every restart. No key is skipped and each chunk is logged exactly
once, regardless of where a previous run failed.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from keystride.crawl.crawler import Crawler
from keystride.crawl.handlers import make_insert_handler
from keystride.crawl.job_set import JobSet
from keystride.crawl.jobs import Job, register
from keystride.crawl.plan import BLOCK_COL, Wave
from keystride.crawl.store import CrawlStore
from keystride.crawl.waves import Handler
from keystride.functions import tuple_text
from keystride.functions.names import column, columns
from keystride.functions.tuples import has_non_null_key, key_tuple
from keystride.operators.keys import key_type
from keystride.plans.joins import lookup_join, no_hot_keys
from keystride.sources.scratch import materialize, temporary_directory
from keystride.sources.stored import StoredTable

_LINK_KEYS = ["job_id", "linked"]


class RepairJob:
    """A named job that crawls a persisted work list. Extra options are passed to ``Crawler``."""

    def __init__(self, store: CrawlStore, name: str, chunk_size: int, **options):
        self.store = store
        self.name = name
        self.chunk_size = chunk_size
        self._options = options
        self.work = store.table(
            f"work-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
        )

    def crawl(
        self, work_df: DataFrame, ordinals: Sequence[str], handler: Handler
    ) -> None:
        """Persist ``work_df`` and register the job if not already done, then run the job to completion."""
        job = Job(
            self.name, "repair.work_list", ordinals, "repair.handler", self.chunk_size
        )
        self.work.append(work_df, tag="listed")
        if self.store.jobs.read(col("job_name") == job.name).isEmpty():
            register(self.store, job)
        Crawler(
            self.store,
            {job.handler: handler},
            {job.source: self.work.read()},
            **self._options,
        ).run(job.name)

    def backfill(self, expected_df: DataFrame, target: StoredTable) -> None:
        """Insert rows whose keys are missing from the target. ``expected_df`` must have one row per key."""

        def get_missing_rows() -> DataFrame:
            return expected_df.join(target.read(), target.key, "left_anti")

        self.crawl(
            get_missing_rows(),
            target.key,
            make_insert_handler(target, lambda wave: wave.rows(*expected_df.columns)),
        )
        if not get_missing_rows().isEmpty():
            raise RuntimeError(
                f"keys are still missing from {target.path} after the backfill"
            )

    def sync(
        self,
        expected_df: DataFrame,
        target: StoredTable,
        compare_cols: Sequence[str],
        compact: bool = False,
    ) -> DataFrame:
        """Upsert and delete rows so the target matches ``expected_df`` on its keys and ``compare_cols``.

        Both must have one row per key. Returns the keys that differed, with their ``sync_result`` ('inserted',
        'updated' or 'deleted') and ``iteration_num``.

        Set ``compact`` if the target will be purged next. Its changes are then merged once, before
        verification, and the purge only needs to remove the superseded files.
        """
        key_cols = target.key
        sync_result = col("sync_result")
        diff_df = compute_diff(expected_df, target.read(), key_cols, compare_cols)
        outcome_schema = (
            diff_df.select(*columns(key_cols), sync_result)
            .schema.toNullable()
            .add("iteration_num", "long")
        )
        outcome_table = StoredTable(
            target.spark, f"{self.work.path}-outcomes", outcome_schema, key_cols
        )

        def apply_changes(wave: Wave) -> None:
            with temporary_directory(target.spark, "sync") as temp_dir:
                changes_df = materialize(
                    wave.rows(*self.work.columns), f"{temp_dir}/rows"
                )
                target.upsert(changes_df.filter(sync_result != "deleted"))
                target.delete(changes_df.filter(sync_result == "deleted"))
                outcome_table.upsert(changes_df)

        self.crawl(diff_df, key_cols, apply_changes)
        if compact:
            target.compact(find_hot=no_hot_keys)
        if not compute_diff(
            expected_df, target.read(), key_cols, compare_cols
        ).isEmpty():
            raise RuntimeError(
                f"{target.path} still differs from its source after the sync"
            )
        return outcome_table.read()


def compute_diff(
    expected_df: DataFrame,
    actual_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert and the keys to delete in ``actual_df``, labeled with ``sync_result``."""
    values = key_tuple(compare_cols)
    expected = col("_wanted")
    actual = col("_found")
    joined_df = expected_df.withColumn("_wanted", values).join(
        actual_df.select(*columns(key_cols), values.alias("_found")),
        list(key_cols),
        "full",
    )
    sync_result = (
        when(actual.isNull(), "inserted")
        .when(expected.isNull(), "deleted")
        .when(expected != actual, "updated")
    )
    return joined_df.filter(sync_result.isNotNull()).select(
        *columns(expected_df.columns), sync_result.alias("sync_result")
    )


class LoggedChunks:
    """Key ranges logged by the jobs on one source, each spanning from a chunk's resume point to its last key."""

    def __init__(
        self,
        source: DataFrame,
        source_name: str,
        ordinals: Sequence[str],
        jobs: DataFrame,
        log: DataFrame,
    ):
        self._source = source
        self._ordinals = list(ordinals)
        schema, _, table = source_name.rpartition(".")
        matches_source = (col("workset_schema") == schema) & (
            col("workset_table") == table
        )
        matching_jobs = jobs.filter(
            matches_source
            & (tuple_text.parse_strings(col("ordinal_columns")) == lit(self._ordinals))
        )
        iterations = materialize(
            lookup_join(
                log, matching_jobs.select("job_id", "boundary_start_tuple"), ["job_id"]
            )
        )

        resume_num = col("resume_iteration_num")
        key_schema = key_type(source, ordinals)
        # Rows with no resume reference join on their own iteration number to avoid skew on a null join key.
        resume_points = iterations.select(
            "job_id",
            col("iteration_num").alias("linked"),
            col("chunk_last_tuple").alias("from"),
        )
        joined_df = lookup_join(
            iterations.withColumn("linked", coalesce(resume_num, "iteration_num")),
            resume_points,
            _LINK_KEYS,
            "left",
        )
        start = when(resume_num.isNull(), col("boundary_start_tuple")).otherwise(
            col("from")
        )
        serialized_bounds = {"resume": start, "end": col("chunk_last_tuple")}
        bounds = {
            name: tuple_text.to_struct(text, key_schema)
            for name, text in serialized_bounds.items()
        }
        has_invalid_bound = col("end").isNull() | (
            start.isNotNull() & col("resume").isNull()
        )
        invalid_reason = when(
            resume_num.isNotNull() & start.isNull(), "dangling_link"
        ).when(has_invalid_bound, "unusable_limit")
        chunk_id = struct("job_id", "fetched_ts", "iteration_num").alias("job_id")
        # Model each chunk as a separate job, with a composite ID of its parent job, fetch time and iteration.
        chunks = joined_df.withColumns(bounds).select(
            chunk_id, *bounds, invalid_reason.alias("problem")
        )
        self._chunks = JobSet(source, self._ordinals, materialize(chunks))

    def unusable(self) -> DataFrame:
        """Return ``job_id``, ``iteration_num`` and ``problem`` for log rows with no valid key range."""
        return self._chunks.not_runnable().select(
            "job_id.job_id", "job_id.iteration_num", "problem"
        )

    def outdated_keys(self, arrival_col: str) -> DataFrame:
        """Return, per job, the keys with a source row whose ``arrival_col`` is after the key's last fetch.

        ``visit_iteration_num`` identifies that fetch. ``reason`` is 'new' if all rows arrived later, else 'changed'.
        """
        key_cols = columns(self._ordinals)
        fetched_ts = col("fetched_ts")
        covered_keys = self._chunks.pending_keys(with_block=True).select(
            BLOCK_COL, "job_id.*", *key_cols
        )
        latest_fetch = F.max(struct("fetched_ts", "iteration_num")).alias("visit")
        fetches = (
            covered_keys.groupBy(BLOCK_COL, "job_id", *key_cols)
            .agg(latest_fetch)
            .select("job_id", *key_cols, "visit.*")
        )
        arrivals = self._source.filter(has_non_null_key(self._ordinals)).groupBy(
            *key_cols
        )
        arrivals = arrivals.agg(
            F.min(column(arrival_col)).alias("_first"),
            F.max(column(arrival_col)).alias("_last"),
        )
        if self._chunks.crowding.hot_keys:
            # Materialize the fetches because they are read twice: to sample for hot keys, then for the join.
            joined_df = lookup_join(materialize(fetches), arrivals, self._ordinals)
        else:
            joined_df = lookup_join(
                fetches, arrivals, self._ordinals, find_hot=no_hot_keys
            )
        outdated_df = joined_df.filter(col("_last") > fetched_ts)
        reason = (
            when(col("_first") > fetched_ts, "new").otherwise("changed").alias("reason")
        )
        return outdated_df.select(
            "job_id",
            *key_cols,
            col("iteration_num").alias("visit_iteration_num"),
            reason,
        )
