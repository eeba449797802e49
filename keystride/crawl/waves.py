"""Plan execution, one wave of chunks at a time: call the handler, write the log, then throttle.

The log has one row per chunk regardless of wave size, and a run stops and resumes only at chunk boundaries.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from keystride.crawl.clock import Clock
from keystride.crawl.pace import WaveSizer
from keystride.crawl.plan import Plan, Wave
from keystride.crawl.watch import LogConflictDetector
from keystride.functions.numbers import div, exact_product
from keystride.functions.times import to_micros
from keystride.session import get_shuffle_partitions
from keystride.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# Keys per shuffle partition in a full wave, summed across all of its jobs.
_WAVE_KEYS_PER_PARTITION = 2**21

# Delivery is at-least-once: a wave is logged after its handler returns, so its keys are replayed after a crash.
Handler = Callable[[Wave], None]


@dataclass(frozen=True)
class RunReport:
    """Summary of a run.

    Attributes:
        finished: false if the run stopped before processing all pending keys.
        null_key_rows: rows that cannot be crawled due to a null key. Bounded and resumed runs skip them and report 0.
        out_of_time: whether the deadline would pass before the next wave could start.
    """

    key_count: int = 0
    chunk_count: int = 0
    finished: bool = False
    null_key_rows: int = 0
    out_of_time: bool = field(default=False, compare=False)


class WaveRunner:
    """Executes plans against one log.

    ``worker`` is logged as ``process_id`` and is random by default. ``wave_keys`` sets the approximate
    number of keys per job in each wave; by default ``WaveSizer`` sizes waves to meet deadlines.
    """

    def __init__(
        self,
        log: StoredTable,
        clock: Clock | None = None,
        worker: int | None = None,
        wave_keys: int | None = None,
    ):
        self.log = log
        self.clock = clock or Clock()
        self.worker = uuid.uuid4().int >> 65 if worker is None else worker
        self.wave_keys = wave_keys

    def new_pace(self) -> WaveSizer:
        """Create a ``WaveSizer`` with no timing history."""
        return WaveSizer(
            _WAVE_KEYS_PER_PARTITION * get_shuffle_partitions(self.log.spark),
            self.wave_keys,
        )

    def log_boundaries(self, starts: DataFrame, watch: LogConflictDetector) -> None:
        """Record start boundaries, given as ``job_id`` and ``chunk_last_tuple``, as iteration 1."""
        boundary_rows = starts.withColumns(
            {"iteration_num": lit(1), "key_count": lit(0)}
        )
        now = lit(self.clock.now())
        watch.refuse_if_overtaken(boundary_rows)
        self._log(boundary_rows, now, now, now)
        watch.note_own_change()

    def run(
        self,
        plan: Plan,
        handler: Handler,
        start_time: datetime | None = None,
        is_outdated: Callable[[], bool] = lambda: False,
        sizer: WaveSizer | None = None,
        watch: LogConflictDetector | None = None,
    ) -> RunReport:
        """Execute the plan until it completes, every job is past its deadline or ``is_outdated()`` is true.

        The first wave is timed from ``start_time``, when planning began, so a run that starts before its
        deadline makes progress however long planning takes. Raises ``StaleRunError`` if the log already has
        one of the wave's iterations; this is checked before calling the handler and again before logging.
        """
        start_time = start_time or self.clock.now()
        sizer = sizer or self.new_pace()
        watch = watch or LogConflictDetector(self.log)
        wave_size_counts = Counter()
        key_count = 0
        chunk_count = 0
        job_count = plan.job_count
        out_of_time = False
        while key_count < plan.key_count:
            wave_keys = sizer.wave_keys(
                job_count, plan.has_deadline, plan.key_count - key_count
            )
            wave = plan.wave(wave_size_counts, wave_keys, start_time)
            if out_of_time := not wave.key_count:
                break
            self._handle(wave, handler, start_time, watch)
            wave_size_counts[wave_keys] += 1
            key_count = key_count + wave.key_count
            chunk_count = chunk_count + wave.chunk_count
            job_count = min(job_count, wave.job_count)
            logger.info(
                "wave %d is logged; %d of %d planned keys are done",
                wave_size_counts.total(),
                key_count,
                plan.key_count,
            )

            duration_secs = (
                self.clock.now() - start_time
            ).total_seconds() + wave.pause_secs
            if out_of_time := duration_secs > wave.secs_left:
                break
            sizer.note(wave, duration_secs)
            self.clock.sleep(wave.pause_secs)
            if is_outdated():
                break
            start_time = self.clock.now()
        return RunReport(
            key_count,
            chunk_count,
            finished=key_count == plan.key_count,
            out_of_time=out_of_time,
        )

    def _handle(
        self,
        wave: Wave,
        handler: Handler,
        start_time: datetime,
        watch: LogConflictDetector,
    ) -> None:
        """Process and log a wave, assigning its chunks consecutive time intervals prorated by key count."""
        first_iterations = wave.first_iterations()
        watch.refuse_if_overtaken(first_iterations, wave.job_scope)
        fetch_micros = to_micros(self.clock.now() - start_time)
        handler(wave)
        watch.refuse_if_overtaken(first_iterations, wave.job_scope)
        chunks = wave.log_rows().hint("rebalance")
        wave_micros = to_micros(self.clock.now() - start_time)

        def prorate(key_count: Column, duration_micros: int) -> Column:
            return div(exact_product(key_count, lit(duration_micros)), wave.key_count)

        keys_before = col("keys_before")
        chunk_keys = col("key_count")
        wave_start = unix_micros(lit(start_time))
        chunk_start = wave_start + prorate(keys_before, wave_micros)
        chunk_end = wave_start + prorate(keys_before + chunk_keys, wave_micros)
        self._log(
            chunks,
            *map(
                timestamp_micros,
                (
                    chunk_start,
                    chunk_start + prorate(chunk_keys, fetch_micros),
                    chunk_end,
                ),
            ),
        )
        watch.note_own_change()

    def _log(
        self,
        chunks: DataFrame,
        started_ts: Column,
        fetched_ts: Column,
        logged_ts: Column,
    ) -> None:
        audit_cols = {
            "process_id": lit(self.worker),
            "started_ts": started_ts,
            "fetched_ts": fetched_ts,
            "logged_ts": logged_ts,
        }
        self.log.append(chunks.withColumns(audit_cols))
