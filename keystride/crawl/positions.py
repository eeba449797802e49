"""Resume positions of the jobs in a run, and planning of their pending keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.types import StructType

from keystride.crawl.plan import MAX_PAUSE_SECS, RANK_RANGE_SCHEMA, Plan
from keystride.crawl.store import get_latest_iterations
from keystride.crawl.watch import LogConflictDetector
from keystride.crawl.waves import WaveRunner
from keystride.functions import tuple_text
from keystride.functions.names import column, columns
from keystride.functions.tuples import (
    Operands,
    any_of,
    has_non_null_key,
    in_key_range,
    key_tuple,
)
from keystride.operators.keys import key_type
from keystride.plans.joins import FREQUENT_KEY_ROWS
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.sources.tables import create_literal_df

# Planning horizons are chosen from a 1-in-N sample of the pending keys.
_HORIZON_SAMPLE = 256


@dataclass(frozen=True)
class Position:
    """A job's resume point and key boundaries.

    Attributes:
        job: its registry row.
        last_iteration_num: its highest logged iteration number, or None.
        after: its exclusive lower bounds: the start boundary and the last logged key, where present.
        end: its end boundary, or None.
        horizon: a key before its end that is the upper bound of the current plan, or None.
    """

    job: Row
    last_iteration_num: int | None
    after: Sequence[Operands]
    end: Operands | None
    horizon: Operands | None = None

    def is_ahead(self, ordinals: Sequence[str]) -> Column:
        """Return a predicate for rows with a non-null key after the job's resume point."""
        predicate = has_non_null_key(ordinals)
        for lower_bound in self.after:
            predicate &= in_key_range(ordinals, lower_bound)
        return predicate

    def is_pending(self, ordinals: Sequence[str]) -> Column:
        """Return a predicate for rows whose key belongs in the current plan."""
        return self.is_ahead(ordinals) & in_key_range(
            ordinals, end=self.horizon or self.end
        )

    def keys_per_wave(self, wave_keys: int) -> int:
        """Estimate the job's keys per wave: capped by its throttle, but at least one chunk."""
        if (self.job.throttle_secs or 0) > 0:
            wave_keys = int(
                min(
                    wave_keys,
                    self.job.chunk_min * MAX_PAUSE_SECS / self.job.throttle_secs,
                )
            )
        return max(wave_keys, self.job.chunk_min)


def read_positions(
    runner: WaveRunner, jobs: Sequence[Row], key: StructType, watch: LogConflictDetector
) -> list[Position]:
    """Read the jobs' resume points, and log the start boundary of those running for the first time."""
    latest_by_job = {}
    if runner.log.exists():
        log = runner.log.read(col("job_id").isin([job.job_id for job in jobs]))
        latest_by_job = {
            job_id: (iteration_num, last_key)
            for job_id, iteration_num, last_key in get_latest_iterations(log).collect()
        }

    positions, boundary_rows = [], []
    for job in jobs:
        iteration_num, last_key = latest_by_job.get(job.job_id, (None, None))
        start, end, last_key = (
            tuple_text.to_literals(text, key)
            for text in (job.boundary_start_tuple, job.boundary_end_tuple, last_key)
        )
        if iteration_num is None and start is not None:
            boundary_rows.append(
                {"job_id": job.job_id, "chunk_last_tuple": job.boundary_start_tuple}
            )
            iteration_num = 1
        positions.append(
            Position(
                job, iteration_num, [bound for bound in (start, last_key) if bound], end
            )
        )
    if boundary_rows:
        start_bounds = create_literal_df(
            runner.log.spark, boundary_rows, "job_id long, chunk_last_tuple string"
        )
        runner.log_boundaries(start_bounds.coalesce(1), watch)
    return positions


def build_plan(
    source: DataFrame,
    ordinals: Sequence[str],
    positions: Sequence[Position],
    deadline: datetime | None,
    folder: str,
) -> tuple[Plan, int]:
    """Return the plan for the pending keys and the number of null-key rows (counted only on a full source scan).

    For a job with a horizon, only full chunks are planned. The remaining keys carry over to the next plan.
    """
    ranked_keys = _RankedKeys(source, ordinals, positions, f"{folder}/keys")
    rows = [
        {
            "job_id": position.job.job_id,
            "first_rank": ranks.start,
            "key_count": len(ranks)
            - (len(ranks) % position.job.chunk_min if position.horizon else 0),
            "chunk_size": position.job.chunk_min,
            "chunks_before": 0,
            "last_iteration_num": position.last_iteration_num,
            "throttle_secs": position.job.throttle_secs,
            "deadline_ts": deadline,
        }
        for position, ranks in zip(positions, ranked_keys.pending)
    ]
    rank_ranges = create_literal_df(source.sparkSession, rows, RANK_RANGE_SCHEMA)
    key_counts = [row["key_count"] for row in rows]
    plan = Plan(
        source,
        ordinals,
        keys=ranked_keys.ranking.rows,
        stretches=rank_ranges,
        key_count=sum(key_counts),
        folder=folder,
        job_count=sum(map(bool, key_counts)),
        has_deadline=deadline is not None,
        may_have_hot_keys=ranked_keys.frequent_keys > 0,
    )
    return plan, ranked_keys.null_key_rows


class KeyRangeSplitter:
    """Splits each job's pending keys into ranges, using split points from a single small sample of those keys.

    Attributes:
        null_key_rows: the number of rows with a null ordinal, if the sample was drawn from the entire source.
    """

    def __init__(
        self,
        source: DataFrame,
        ordinals: Sequence[str],
        positions: Sequence[Position],
        folder: str,
    ):
        is_sampled = ~has_non_null_key(ordinals) | (
            xxhash64(*columns(ordinals)) % _HORIZON_SAMPLE == 0
        )
        sample = _RankedKeys(
            source.filter(is_sampled), ordinals, positions, f"{folder}/sample"
        )
        self.null_key_rows = sample.null_key_rows
        self._ranking = sample.ranking
        self._key = key_type(source, ordinals)
        self._ahead = self._ahead_before = sample.pending

    def advance(
        self, positions: Sequence[Position], num_waves: int, wave_keys: int
    ) -> list[Position]:
        """Return the positions with their horizons advanced by about ``num_waves`` waves, or cleared near the end."""
        steps = [
            -(-num_waves * position.keys_per_wave(wave_keys) // _HORIZON_SAMPLE)
            for position in positions
        ]
        horizon_ranks = [
            pending[step - 1] if step <= len(pending) else None
            for pending, step in zip(self._ahead, steps)
        ]
        self._ahead_before, self._ahead = self._ahead, [
            pending[step:] for pending, step in zip(self._ahead, steps)
        ]
        serialized_keys = {}
        if any(horizon_ranks):
            boundary_keys = self._ranking.rows(
                [(rank, rank) for rank in horizon_ranks if rank]
            )
            serialized_keys = dict(
                boundary_keys.select(
                    RANK_COL, tuple_text.to_text(key_tuple(self._key.names), self._key)
                ).collect()
            )
        horizons = [
            tuple_text.to_literals(serialized_keys.get(rank), self._key)
            for rank in horizon_ranks
        ]
        return [
            replace(position, horizon=horizon)
            for position, horizon in zip(positions, horizons)
        ]

    def step_back(self) -> None:
        """Roll back the last ``advance`` when its ranges were not completed."""
        self._ahead = self._ahead_before


class _RankedKeys:
    """The sorted keys pending for any job, and each job's rank range.

    Only the jobs' ranges are read. If one of them covers the entire source, rows with a null ordinal are counted
    in the same pass: they are grouped into one all-null key, which sorts first and is not pending for any job.
    Hot keys are also counted. If there are none, joining the source to the keys can skip sampling for skew.
    """

    def __init__(
        self,
        source: DataFrame,
        ordinals: Sequence[str],
        positions: Sequence[Position],
        folder: str,
    ):
        has_key = has_non_null_key(ordinals)
        pending_filters = [position.is_pending(ordinals) for position in positions]
        if all(
            position.after or position.end or position.horizon for position in positions
        ):
            source = source.filter(any_of(pending_filters))
        keys = source.groupBy(
            *[when(has_key, column(name)).alias(name) for name in ordinals]
        )
        keys = keys.agg(F.count("*").alias("_key_rows"))
        row_count = col("_key_rows")
        preceding_filters = [~position.is_ahead(ordinals) for position in positions]
        count_conditions = [
            has_key & (row_count > FREQUENT_KEY_ROWS),
            *preceding_filters,
            *pending_filters,
        ]
        count_exprs = [
            when(~has_key, row_count),
            *[condition.cast("long") for condition in count_conditions],
        ]
        self.ranking = Ranking(keys, ordinals, folder, count_exprs)
        self.null_key_rows, self.frequent_keys, *counts = self.ranking.totals
        self.pending = [
            range(offset + 1, offset + count + 1)
            for offset, count in zip(counts, counts[len(preceding_filters) :])
        ]
