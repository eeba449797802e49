"""DataFrame operations over all jobs registered on one source.

There may be millions of jobs, with overlapping ranges that vary from empty to the entire source.
A range join against the keys would compare every pair. Instead, the keys and job boundaries are
sorted together and ranked once, which maps each job to a rank range. Key counts are then rank
differences, and a job's keys are found with an equi-join on rank blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from keystride.crawl.crawler import validate_ordinals
from keystride.crawl.plan import BLOCK_COL, Crowding, Plan, join_keys_to_ranges
from keystride.crawl.store import get_latest_iterations
from keystride.crawl.watch import LogConflictDetector
from keystride.crawl.waves import Handler, RunReport, WaveRunner
from keystride.functions import tuple_text
from keystride.functions.names import columns
from keystride.functions.numbers import ceil_div
from keystride.functions.tuples import any_of, in_key_range
from keystride.operators.keys import distinct_keys, key_type, non_null_keys
from keystride.plans.joins import no_hot_keys
from keystride.plans.ranking import RANK_COL, in_spans
from keystride.plans.scan import (
    OrderedScan,
    single_partition_key,
    running_count,
    running_sum,
)
from keystride.sources.scratch import materialize, temporary_directory

# Maximum number of key ranges in the source scan filter. Together they cover every job's range.
_MAX_SCAN_RANGES = 16


@dataclass(frozen=True)
class JobSet:
    """Jobs with their positions in the key order of one source.

    ``positions`` has one row per job: ``job_id``, ``chunk_size``, ``throttle_secs``, the typed tuples
    ``start``, ``resume`` and ``end`` (null if unbounded), ``last_iteration_num``,
    ``boundary_start_tuple``, and ``problem``, which is null if the job is runnable.
    """

    source: DataFrame
    ordinals: Sequence[str]
    positions: DataFrame

    @classmethod
    def on(
        cls,
        source: DataFrame,
        source_name: str,
        ordinals: Sequence[str],
        jobs: DataFrame,
        log: DataFrame,
    ) -> "JobSet":
        """Build a job set from ``jobs`` and their logs for the source registered as ``source_name``."""
        key_schema = key_type(source, validate_ordinals(source, ordinals))
        schema, _, table = source_name.rpartition(".")
        matches_source = (F.col("workset_schema") == schema) & (
            F.col("workset_table") == table
        )
        text_cols = {
            "start": "boundary_start_tuple",
            "end": "boundary_end_tuple",
            "last": "chunk_last_tuple",
        }
        parsed_cols = {
            name: when(matches_source, tuple_text.to_struct(F.col(col), key_schema))
            for name, col in text_cols.items()
        }
        parse_failed = {
            name: F.col(col).isNotNull() & F.col(name).isNull()
            for name, col in text_cols.items()
        }
        problem = (
            when(~matches_source, "other_source")
            .when(
                ~tuple_text.parse_strings(F.col("ordinal_columns")).eqNullSafe(
                    lit(key_schema.names)
                ),
                "other_ordinals",
            )
            .when(F.col("chunk_min") < 1, "bad_chunk")
            .when(parse_failed["start"] | parse_failed["end"], "bad_boundary")
            .when(parse_failed["last"], "bad_log")
        )
        positions = (
            jobs.join(get_latest_iterations(log), "job_id", "left")
            .withColumns(parsed_cols)
            .select(
                "job_id",
                F.col("chunk_min").alias("chunk_size"),
                "throttle_secs",
                "start",
                greatest("start", "last").alias("resume"),
                "end",
                F.col("iteration_num").alias("last_iteration_num"),
                "boundary_start_tuple",
                problem.alias("problem"),
            )
        )
        return cls(source, key_schema.names, materialize(positions))

    def runnable(self) -> DataFrame:
        """Return the positions of the runnable jobs."""
        return self.positions.filter(F.col("problem").isNull())

    def not_runnable(self) -> DataFrame:
        """Return ``job_id`` and ``problem`` for the jobs that cannot run."""
        return self.positions.filter(F.col("problem").isNotNull()).select(
            "job_id", "problem"
        )

    def progress(self) -> DataFrame:
        """Return exact ``total_keys``, ``pending_keys``, ``pending_chunks`` and ``pct_done`` per runnable job."""
        jobs = self.runnable()
        ranks = _aggregate_ranks_by_job(
            self._ranked(jobs, "start", "resume", "end"), "start", "resume", "end"
        )
        total = greatest(F.col("end_rank") - F.col("start_rank"), lit(0))
        pending = greatest(F.col("end_rank") - F.col("resume_rank"), lit(0))
        return jobs.join(ranks, "job_id").select(
            "job_id",
            total.alias("total_keys"),
            pending.alias("pending_keys"),
            ceil_div(pending, F.col("chunk_size")).alias("pending_chunks"),
            try_divide(100 * (total - pending), total).alias("pct_done"),
        )

    def next_pages(self) -> DataFrame:
        """Return each runnable job's next chunk: ``job_id``, a 1-based ``page_pos``, and the ordinals."""
        keys, jobs = self._placed(self.runnable())
        last_rank = F.col("first_rank") + least("key_count", "chunk_size") - 1
        pages = join_keys_to_ranges(
            keys,
            jobs.select("job_id", "first_rank", last_rank.alias("last_rank")),
            "_page",
        )
        page_pos = F.col(RANK_COL) - F.col("_page.first_rank") + 1
        return pages.select(
            "_page.job_id", page_pos.alias("page_pos"), *columns(self.ordinals)
        )

    def pending_keys(self, with_block: bool = False) -> DataFrame:
        """Return ``job_id`` and the ordinals for every key between each runnable job's resume point and end.

        ``with_block`` adds the join key ``BLOCK_COL``. Grouping by it along with the ordinals avoids a shuffle.
        """
        keys, ranges = self._pending_ranges
        pending = join_keys_to_ranges(
            keys, ranges, "_range", None if self.crowding.hot_blocks else no_hot_keys
        )
        return pending.select(
            "_range.job_id",
            *columns(self.ordinals),
            *([BLOCK_COL] if with_block else []),
        )

    @cached_property
    def crowding(self) -> Crowding:
        """Skew flags indicating whether many jobs have the same keys pending."""
        _, ranges = self._pending_ranges
        return Crowding.of(ranges)

    def explain_missing(self, target: DataFrame) -> DataFrame:
        """Return ``covering_jobs`` and ``cause`` for each source key missing from the target.

        The cause is 'pending' if a job has yet to process the key, else 'passed' if the key is within
        a job's boundaries, else 'uncovered'. A single sweep-line pass in key order counts the active ranges.
        """
        missing_keys = distinct_keys(self.source, self.ordinals).join(
            target, list(self.ordinals), "left_anti"
        )
        bounds = self._limits(self.runnable(), "start", "resume", "end")

        def get_range_count_delta(start_col: str) -> Column:
            is_valid_range = coalesce(F.col(start_col) < F.col("end"), lit(True))
            return when(
                is_valid_range,
                when(F.col("_limit") == start_col, 1).when(
                    F.col("_limit") == "end", -1
                ),
            )

        deltas = {
            "_covering": get_range_count_delta("start"),
            "_pending": get_range_count_delta("resume"),
        }
        markers = self._as_keys(bounds.withColumns(deltas), *deltas)
        running_sums = {
            name: running_sum(coalesce(F.col(name), lit(0))) for name in deltas
        }
        coverage = self._scan(self.source, markers).run(
            _union_keys_and_markers(missing_keys, markers), running_sums
        )
        cause = (
            when(F.col("_pending") > 0, "pending")
            .when(F.col("_covering") > 0, "passed")
            .otherwise("uncovered")
        )
        return coverage.filter(F.col("job_id").isNull()).select(
            *columns(self.ordinals),
            F.col("_covering").alias("covering_jobs"),
            cause.alias("cause"),
        )

    def run(
        self,
        runner: WaveRunner,
        handler: Handler,
        deadline: datetime | DataFrame | None = None,
        throttle: bool = True,
    ) -> RunReport:
        """Run every runnable job from its resume point to its end in a single plan.

        ``deadline`` is either shared by all jobs, or a DataFrame of ``job_id`` and ``deadline_ts`` with one row
        per job to run. Positions are not updated: the next run needs a new ``JobSet``, or it raises ``StaleRunError``.
        """
        start_time = runner.clock.now()
        if isinstance(deadline, DataFrame):
            jobs = self.runnable().join(deadline, "job_id")
        else:
            jobs = self.runnable().withColumn(
                "deadline_ts", lit(deadline).cast("timestamp")
            )
        if not throttle:
            jobs = jobs.withColumn("throttle_secs", lit(0.0))
        if jobs.isEmpty():
            return RunReport(finished=True)
        conflict_detector = LogConflictDetector(runner.log)
        next_iteration = coalesce("last_iteration_num", lit(0)) + 1
        conflict_detector.refuse_if_logged(
            jobs.select("job_id", next_iteration.alias("iteration_num"))
        )

        should_log_start = (
            F.col("last_iteration_num").isNull() & F.col("start").isNotNull()
        )
        start_bounds = jobs.filter(should_log_start).select(
            "job_id", F.col("boundary_start_tuple").alias("chunk_last_tuple")
        )
        runner.log_boundaries(start_bounds, conflict_detector)
        jobs = jobs.withColumn(
            "last_iteration_num",
            when(should_log_start, 1).otherwise(F.col("last_iteration_num")),
        )
        with temporary_directory(self.source.sparkSession, "plan") as temp_dir:
            keys, jobs = self._placed(jobs, f"{temp_dir}/keys")
            rank_ranges = materialize(
                jobs.withColumn("chunks_before", lit(0)), f"{temp_dir}/stretches"
            )
            totals = rank_ranges.agg(
                F.sum("key_count"), count("*"), count("deadline_ts")
            )
            key_count, job_count, deadline_count = totals.first()
            plan = Plan(
                self.source,
                self.ordinals,
                keys=lambda spans: keys.filter(in_spans(F.col(RANK_COL), spans)),
                stretches=rank_ranges,
                key_count=key_count or 0,
                folder=temp_dir,
                job_count=job_count,
                has_deadline=deadline_count > 0,
            )
            return runner.run(plan, handler, start_time, watch=conflict_detector)

    @cached_property
    def _pending_ranges(self) -> tuple[DataFrame, DataFrame]:
        """The ranked keys and each job's rank range. Ranges are materialized because computing them scans all keys."""
        keys, jobs = self._placed(self.runnable())
        last_rank = F.col("first_rank") + F.col("key_count") - 1
        return keys, materialize(
            jobs.select("job_id", "first_rank", last_rank.alias("last_rank"))
        )

    def _placed(
        self, jobs: DataFrame, path: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ranked keys, and the jobs that have pending keys with their ``first_rank`` and ``key_count``."""
        ranked = materialize(self._ranked(jobs, "resume", "end"), path)
        range_cols = {
            "first_rank": F.col("resume_rank") + 1,
            "key_count": F.col("end_rank") - F.col("resume_rank"),
        }
        jobs = jobs.join(
            _aggregate_ranks_by_job(ranked, "resume", "end"), "job_id"
        ).withColumns(range_cols)
        keys = ranked.filter(F.col("job_id").isNull()).select(
            RANK_COL, *columns(self.ordinals)
        )
        return keys, jobs.filter(F.col("key_count") > 0)

    def _ranked(self, jobs: DataFrame, *bound_cols: str) -> DataFrame:
        """Rank the job boundaries and the keys between them. ``RANK_COL`` counts those keys at or below each row."""
        markers = self._as_keys(self._limits(jobs, *bound_cols))
        source = self.source.filter(self._covering(jobs, bound_cols[0]))
        keys_and_markers = _union_keys_and_markers(
            distinct_keys(source, self.ordinals), markers
        )
        return self._scan(source, markers).run(
            keys_and_markers, {RANK_COL: running_count(F.col("job_id").isNull())}
        )

    def _covering(self, jobs: DataFrame, start_col: str) -> Column:
        """Build a scan filter that matches every key between any job's ``start_col`` boundary and its end.

        Jobs with nearby lower bounds are grouped into one range, from their minimum start to their maximum end.
        """
        key_schema = key_type(self.source, self.ordinals)
        is_valid_range = coalesce(F.col(start_col) < F.col("end"), lit(True))
        ranges = jobs.filter(is_valid_range).select(
            F.col(start_col).alias("opening"), "end"
        )
        bounding_ranges = _get_bounding_ranges(
            ranges.repartitionByRange(_MAX_SCAN_RANGES, "opening"), spark_partition_id()
        )
        text_cols = [
            when(F.col(name).isNotNull(), tuple_text.to_text(F.col(name), key_schema))
            for name in ranges.columns
        ]
        scan_ranges = _merge_ranges(bounding_ranges).select(text_cols).collect()
        bounds = (
            [tuple_text.to_literals(text, key_schema) for text in row]
            for row in scan_ranges
        )
        return any_of(
            [in_key_range(self.ordinals, start, end) for start, end in bounds]
        )

    def _scan(self, source: DataFrame, markers: DataFrame) -> OrderedScan:
        """Build a scan in key order, where a key (null job_id) sorts before the boundary markers equal to it."""
        reference_df = _union_keys_and_markers(
            non_null_keys(source, self.ordinals), markers
        )
        return OrderedScan(
            reference_df, ["_is_open_end", *self.ordinals, "job_id", "_limit"]
        )

    def _as_keys(self, bounds: DataFrame, *extra_cols: str) -> DataFrame:
        """Flatten boundaries into key columns. A missing start is all null and sorts first; a missing end is flagged."""
        is_open_end = (F.col("_limit") == "end") & F.col("_tuple").isNull()
        return bounds.select(
            is_open_end.alias("_is_open_end"),
            "_tuple.*",
            "job_id",
            "_limit",
            *extra_cols,
        )

    @staticmethod
    def _limits(jobs: DataFrame, *bound_cols: str) -> DataFrame:
        bound_structs = [
            struct(lit(name).alias("_limit"), F.col(name).alias("_tuple"))
            for name in bound_cols
        ]
        return jobs.select("*", inline(array(*bound_structs)))


def _get_bounding_ranges(ranges: DataFrame, group_key: Column) -> DataFrame:
    """Return one range per group, from its minimum ``opening`` to its maximum ``end``. Null means unbounded."""

    def aggregate_bound(name: str, agg_func: Callable[[str], Column]) -> Column:
        return when(count(name) == count("*"), agg_func(name)).alias(name)

    return (
        ranges.groupBy(group_key)
        .agg(aggregate_bound("opening", F.min), aggregate_bound("end", F.max))
        .select("opening", "end")
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges. Expects at most ``_MAX_SCAN_RANGES`` rows."""
    window = Window.partitionBy(single_partition_key("opening")).orderBy("opening")
    max_end = F.max(struct(F.col("end").isNull().alias("is_open"), "end"))
    prev_max_end = max_end.over(window.rowsBetween(Window.unboundedPreceding, -1))[
        "end"
    ]
    flagged = ranges.coalesce(1).withColumn(
        "after_gap", F.col("opening") > prev_max_end
    )
    return _get_bounding_ranges(
        flagged.withColumn("gaps", count_if("after_gap").over(window)), F.col("gaps")
    )


def _union_keys_and_markers(keys: DataFrame, markers: DataFrame) -> DataFrame:
    return keys.withColumn("_is_open_end", lit(False)).unionByName(
        markers, allowMissingColumns=True
    )


def _aggregate_ranks_by_job(ranked: DataFrame, *bound_names: str) -> DataFrame:
    rank_cols = [
        F.max(when(F.col("_limit") == name, F.col(RANK_COL))).alias(f"{name}_rank")
        for name in bound_names
    ]
    return ranked.filter(F.col("job_id").isNotNull()).groupBy("job_id").agg(*rank_cols)
