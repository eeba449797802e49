"""Run a registered job, or all threads of a title, by name."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from keystride.crawl.clock import Clock
from keystride.crawl.jobs import MAX_THREADS, THREAD_SEPARATOR, qualify_name
from keystride.crawl.pace import WaveSizer
from keystride.crawl.plan import RESERVED_NAMES
from keystride.crawl.positions import (
    KeyRangeSplitter,
    Position,
    build_plan,
    read_positions,
)
from keystride.crawl.store import CrawlStore
from keystride.crawl.watch import LogConflictDetector
from keystride.crawl.waves import Handler, RunReport, WaveRunner
from keystride.functions import tuple_text
from keystride.functions.names import validate_alias
from keystride.functions.tuples import has_non_null_key
from keystride.operators.keys import key_type
from keystride.operators.projection import resolve_column_name
from keystride.sources.scratch import temporary_directory

logger = logging.getLogger(__name__)

# A DataFrame is a fixed snapshot of its files; a callable is re-evaluated whenever a plan is built.
Source = DataFrame | Callable[[], DataFrame]

# Approximate number of waves whose keys are ranked at once when a run may stop or replan after any wave.
_WAVES_PER_RANGE = 4


class Crawler:
    """Stateless runner for a store's jobs. Every run loads its state from the registry and the log.

    Args:
        store: the store containing the job registry and the log.
        handlers: handler functions, keyed by the handler names that jobs are registered with.
        sources: work sources by name. Other names are looked up in the Spark catalog.
        clock, worker, wave_keys: see ``WaveRunner``.
    """

    def __init__(
        self,
        store: CrawlStore,
        handlers: Mapping[str, Handler],
        sources: Mapping[str, Source] | None = None,
        *,
        clock: Clock | None = None,
        worker: int | None = None,
        wave_keys: int | None = None,
    ):
        self.store = store
        self.handlers = handlers
        self.sources = sources or {}
        self.runner = WaveRunner(store.log, clock, worker, wave_keys)

    def run(
        self, job_name: str, deadline: datetime | None = None, follow: bool = False
    ) -> RunReport:
        """Crawl from the job's last logged key or its start boundary, whichever is later, to its end.

        A run reads a snapshot of the source taken at startup. With ``follow``, it replans after any
        wave during which the source changed, picking up rows added ahead of its position. Rows added
        behind the position are never processed. Raises ``StaleRunError`` if a concurrent run of the job gets ahead.
        """
        return self.start(job_name, deadline, follow).finish()

    def run_threads(
        self, title: str, deadline: datetime | None = None, follow: bool = False
    ) -> RunReport:
        """Run all threads of a title in parallel from a shared plan. Each thread keeps its own log."""
        jobs = self._registrations(
            col("job_name").startswith(title + THREAD_SEPARATOR), f"title {title!r}"
        )
        return Run(self, jobs, deadline, follow).finish()

    def start(
        self, job_name: str, deadline: datetime | None = None, follow: bool = False
    ) -> "Run":
        """Prepare a run without executing it: validate the job and load its position from the log."""
        return Run(
            self,
            self._registrations(col("job_name") == job_name, f"job {job_name!r}"),
            deadline,
            follow,
        )

    def count_keyless(self, job_name: str) -> int:
        """Count a job's source rows with a null ordinal. A run only counts these if it covers the whole source."""
        (job,) = self._registrations(col("job_name") == job_name, f"job {job_name!r}")
        source_df = self.source(qualify_name(job.workset_schema, job.workset_table))
        return source_df.filter(
            ~has_non_null_key(
                validate_ordinals(source_df, json.loads(job.ordinal_columns))
            )
        ).count()

    def _registrations(self, predicate: Column, label: str) -> list[Row]:
        jobs = self.store.jobs.read(predicate).take(MAX_THREADS + 1)
        if not jobs:
            raise LookupError(f"{label} is not registered")
        if len(jobs) > MAX_THREADS:
            raise ValueError(
                f"{label} has more than {MAX_THREADS} threads; run them as a JobSet"
            )
        configs = {
            (
                j.workset_schema,
                j.workset_table,
                j.sproc_schema,
                j.sproc_name,
                j.ordinal_columns,
            )
            for j in jobs
        }
        if len(configs) > 1:
            raise ValueError(
                f"the threads of {label} differ in source, handler or ordinals"
            )
        if any(job.chunk_min < 1 for job in jobs):
            raise ValueError(f"{label} has a chunk size below 1")
        return jobs

    def handler(self, name: str) -> Handler:
        """Return the named handler. Raises LookupError if it does not exist."""
        if validate_alias(name) not in self.handlers:
            raise LookupError(
                f"there is no handler {name!r}; the known ones are {sorted(self.handlers)}"
            )
        return self.handlers[name]

    def source(self, name: str) -> DataFrame:
        """Return the current snapshot of the named work source. Raises LookupError if it does not exist."""
        if name in self.sources:
            source = self.sources[name]
            return source if isinstance(source, DataFrame) else source()
        catalog = self.store.spark.catalog
        if not catalog.tableExists(name):
            raise LookupError(f"there is no work source {name!r}")
        catalog.refreshTable(name)
        return self.store.spark.table(name)


class Run:
    """A run of jobs sharing a source, ordinals and handler. Loads their positions on creation; ``finish`` runs them."""

    def __init__(
        self,
        crawler: Crawler,
        jobs: Sequence[Row],
        deadline: datetime | None,
        follow: bool,
    ):
        self._runner = crawler.runner
        self._jobs = jobs
        self._follow = follow
        self._deadline = deadline and deadline.astimezone(UTC)
        self._handler = crawler.handler(
            qualify_name(jobs[0].sproc_schema, jobs[0].sproc_name)
        )
        self._read_source = lambda: crawler.source(
            qualify_name(jobs[0].workset_schema, jobs[0].workset_table)
        )
        self._started = self._runner.clock.now()
        self._take_source()
        self._ordinals = validate_ordinals(
            self._source, json.loads(jobs[0].ordinal_columns)
        )
        self._take_positions()

    def finish(self) -> RunReport:
        """Process pending keys until none remain or the deadline passes."""
        if self._deadline is not None and self._started > self._deadline:
            return RunReport(out_of_time=True)
        sizer = self._runner.new_pace()
        if self._deadline is None and not self._follow:
            report = self._work(self._positions, sizer)
        else:
            with temporary_directory(self._source.sparkSession, "horizons") as tmp_dir:
                report = self._work_by_range(
                    KeyRangeSplitter(
                        self._source, self._ordinals, self._positions, tmp_dir
                    ),
                    sizer,
                )
        if report.null_key_rows:
            name = self._jobs[0].job_name
            logger.warning(
                "job %r: %d rows have a null ordinal and cannot be crawled",
                name,
                report.null_key_rows,
            )
        return report

    def _work_by_range(self, splitter: KeyRangeSplitter, sizer: WaveSizer) -> RunReport:
        """Rank and process one key range at a time to avoid sorting keys that the run never reaches."""
        key_count = chunk_count = 0
        while True:
            wave_keys = sizer.wave_keys(len(self._jobs), self._deadline is not None)
            positions = splitter.advance(self._positions, _WAVES_PER_RANGE, wave_keys)
            report = self._work(positions, sizer)
            key_count = key_count + report.key_count
            chunk_count = chunk_count + report.chunk_count
            if not report.finished:
                splitter.step_back()

            is_at_end = report.finished and all(
                position.horizon is None for position in positions
            )
            finished = is_at_end and not (report.key_count and self._is_outdated())
            timed_out = report.out_of_time or (
                key_count > 0 and self._runner.clock.is_past(self._deadline)
            )
            if finished or timed_out:
                return RunReport(
                    key_count, chunk_count, finished, splitter.null_key_rows, timed_out
                )
            if key_count:
                self._started = self._runner.clock.now()
            if self._is_outdated():
                self._take_source()
            self._take_positions()

    def _work(self, positions: Sequence[Position], sizer: WaveSizer) -> RunReport:
        """Build and run one plan. Reads the source only once, as it may be an expensive view or a busy database."""
        with temporary_directory(self._source.sparkSession, "plan") as tmp_dir:
            plan, null_key_rows = build_plan(
                self._source, self._ordinals, positions, self._deadline, tmp_dir
            )
            report = self._runner.run(
                plan,
                self._handler,
                self._started,
                self._is_outdated,
                sizer,
                self._watch,
            )
        return replace(report, null_key_rows=null_key_rows)

    def _take_positions(self) -> None:
        self._watch = LogConflictDetector(self._runner.log)
        self._positions = read_positions(
            self._runner,
            self._jobs,
            key_type(self._source, self._ordinals),
            self._watch,
        )

    def _take_source(self) -> None:
        self._source = self._read_source()
        self._files = set(self._source.inputFiles()) if self._follow else set()

    def _is_outdated(self) -> bool:
        """Return whether a followed source's files changed since planning. One with no files is assumed changed."""
        return self._follow and (
            not self._files or set(self._read_source().inputFiles()) != self._files
        )


def validate_ordinals(source_df: DataFrame, names: Sequence[str]) -> list[str]:
    """Resolve ordinals to the source's column names. Raises on an invalid one rather than crawl by a partial key."""
    if isinstance(names, str) or not names:
        raise ValueError(f"ordinals must be a nonempty list of names, not {names!r}")
    ordinals = []
    for name in names:
        resolved_name = resolve_column_name(source_df, name)
        if resolved_name is None:
            raise LookupError(
                f"the work source has no column {name!r}, only {source_df.columns}"
            )
        if resolved_name in ordinals:
            raise ValueError(f"the ordinal {name!r} is listed twice")
        if resolved_name.lower() in RESERVED_NAMES:
            raise ValueError(
                f"rename the ordinal {name!r} in a view; a crawl uses that name"
            )
        if not isinstance(
            data_type := source_df.schema[resolved_name].dataType, tuple_text.KEY_TYPES
        ):
            raise ValueError(
                f"the ordinal {name!r} is a {data_type.simpleString()}, which no key can hold"
            )
        ordinals.append(resolved_name)
    return ordinals
