"""The execution plan for a run, and its division into waves (batches of chunks).

An in-database crawler fetches and processes one chunk per step. On Spark that would cost a scan
and a job for every few hundred keys. Instead, the pending keys are sorted, ranked and materialized once,
so each job is a rank range whose chunks can be computed arithmetically. Each step then processes a wave:
enough consecutive chunks from every job to keep the cluster busy.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from keystride.crawl.jobs import MAX_THREADS
from keystride.functions import tuple_text
from keystride.functions.names import columns
from keystride.functions.numbers import ceil_div, div
from keystride.functions.times import seconds_between
from keystride.functions.tuples import any_of, key_tuple, tuple_ge, tuple_le
from keystride.operators.keys import key_type
from keystride.operators.sequences import expand_ranges
from keystride.plans.joins import (
    FREQUENT_KEY_ROWS,
    HotKeyFinder,
    lookup_join,
    no_hot_keys,
)
from keystride.plans.ranking import RANK_COL, Span, in_spans
from keystride.plans.scan import OrderedScan, running_sum
from keystride.session import get_shuffle_partitions
from keystride.sources.scratch import materialize
from keystride.sources.tables import create_literal_df

RANK_RANGE_SCHEMA = """
    job_id bigint, first_rank bigint, key_count bigint, chunk_size bigint, chunks_before bigint,
    last_iteration_num bigint, throttle_secs double, deadline_ts timestamp"""
# Columns passed to a handler in addition to the ordinals.
RESERVED_NAMES = ("job_id", "iteration_num")

# A throttled job's waves are capped so that its pause does not exceed this duration.
MAX_PAUSE_SECS = 60
# Source rows are partitioned by rank into this many directories, so that a wave reads only a few of them.
_NUM_BUCKETS = 256
# Block size, in ranks, for joining keys to overlapping ranges.
_RANKS_PER_BLOCK = 256
BLOCK_COL = "_block"
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class Plan:
    """Ranked keys and the rank ranges that jobs have to process.

    Attributes:
        source: the source to crawl.
        ordinals: its key columns.
        keys: returns the ordinals and ``RANK_COL`` of the keys within the given rank spans.
        stretches: rank ranges in ``RANK_RANGE_SCHEMA``, normally one per job. Each starts a new chunk.
            ``chunks_before`` counts the chunks in the job's earlier ranges, and
            ``last_iteration_num`` is its highest logged iteration number, or null if it has no log.
        key_count: the total number of keys across all ranges.
        folder: a shared directory that exists for the duration of the run.
        job_count: the number of jobs with pending keys.
        has_deadline: whether any of those jobs has a deadline.
        may_have_hot_keys: false if the source rows were counted by key and no hot key was found.
    """

    source: DataFrame
    ordinals: Sequence[str]
    keys: Callable[[Sequence[Span]], DataFrame]
    stretches: DataFrame
    key_count: int
    folder: str
    job_count: int = 1
    has_deadline: bool = False
    may_have_hot_keys: bool = True
    _shelved: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def wave(
        self, prev_wave_counts: Mapping[int, int], wave_keys: int, now: datetime
    ) -> "Wave":
        """Build the next wave, with about ``wave_keys`` keys from every job whose deadline has not passed.

        ``prev_wave_counts`` maps each value of ``wave_keys`` to the number of previous waves of that size.
        """
        chunk_size = col("chunk_size")
        throttle = when(col("throttle_secs") > 0, col("throttle_secs"))

        def get_chunk_count(num_keys: int) -> Column:
            max_by_keys = div(lit(num_keys), chunk_size)
            max_by_pause = (MAX_PAUSE_SECS / throttle).try_cast("long")
            return greatest(least(max_by_keys, max_by_pause), lit(1))

        chunks_per_wave = get_chunk_count(wave_keys)
        chunk_offset = sum(
            (get_chunk_count(size) * count for size, count in prev_wave_counts.items()),
            -col("chunks_before"),
        )
        wave_cols = {
            "from_chunk": greatest(chunk_offset, lit(0)),
            "to_chunk": least(
                chunk_offset + chunks_per_wave, ceil_div(col("key_count"), chunk_size)
            ),
            "secs_left": coalesce(
                seconds_between(lit(now), "deadline_ts"), lit(float("inf"))
            ),
        }
        from_chunk, to_chunk, secs_left = map(col, wave_cols)
        start_offset = from_chunk * chunk_size
        end_offset = least(to_chunk * chunk_size, "key_count")
        completed_chunks = col("chunks_before") + from_chunk
        active_ranges = self.stretches.withColumns(wave_cols).filter(
            (from_chunk < to_chunk) & (secs_left >= 0)
        )
        slices = active_ranges.select(
            "job_id",
            chunk_size,
            (col("first_rank") + start_offset).alias("first_rank"),
            (col("first_rank") + end_offset - 1).alias("last_rank"),
            coalesce(
                col("last_iteration_num") + completed_chunks,
                nullif(completed_chunks, lit(0)),
            ).alias("last_iteration_num"),
            (end_offset - start_offset).alias("key_count"),
            (to_chunk - from_chunk).alias("chunk_count"),
            coalesce(throttle * (to_chunk - from_chunk), lit(0.0)).alias("pause_secs"),
            secs_left,
        )
        return Wave(self, slices)

    def key_ranges(self, spans: Sequence[Span]) -> Column:
        """Build a filter on the ordinals that matches each span from its first to its last key, inclusive."""
        key_schema = key_type(self.source, self.ordinals)
        boundary_keys = self.keys([(rank, rank) for span in spans for rank in span])
        serialized_keys = boundary_keys.select(
            RANK_COL, tuple_text.to_text(key_tuple(self.ordinals), key_schema)
        ).collect()
        key_by_rank = {
            rank: tuple_text.to_literals(text, key_schema)
            for rank, text in serialized_keys
        }
        key_cols = columns(self.ordinals)
        return any_of(
            [
                tuple_ge(key_cols, key_by_rank[first])
                & tuple_le(key_cols, key_by_rank[last])
                for first, last in spans
            ]
        )

    def source_rows(
        self, col_names: Sequence[str], spans: Sequence[Span], key_filter: Column
    ) -> DataFrame:
        """Return the ordinals, ``col_names`` and ``RANK_COL`` of the source rows whose key is in the spans."""
        df = self.source.filter(key_filter).select(
            *columns([*self.ordinals, *col_names])
        )
        keys = self.keys(spans)
        hot_key_finder = None if self.may_have_hot_keys else no_hot_keys
        return lookup_join(
            df, keys, self.ordinals, sized_by=keys, find_hot=hot_key_finder
        )

    def shelved_rows(
        self, col_names: Sequence[str], spans: Sequence[Span]
    ) -> DataFrame:
        """Like ``source_rows``, but read from a rank-partitioned copy that is materialized once for all waves."""
        first_rank, last_rank = self._reach
        bucket_width = (last_rank - first_rank) // _NUM_BUCKETS + 1
        if tuple(col_names) not in self._shelved:
            df = self.source_rows(
                col_names, [self._reach], self.key_ranges([self._reach])
            )
            df = df.withColumn("_shelf", div(col(RANK_COL), bucket_width)).hint(
                "rebalance", "_shelf"
            )
            self._shelved[tuple(col_names)] = materialize(
                df, f"{self.folder}/rows-{len(self._shelved)}", "_shelf"
            )
        partition_filter = in_spans(
            col("_shelf"),
            [(low // bucket_width, high // bucket_width) for low, high in spans],
        )
        return (
            self._shelved[tuple(col_names)]
            .filter(partition_filter & in_spans(col(RANK_COL), spans))
            .drop("_shelf")
        )

    @cached_property
    def _reach(self) -> Span:
        pending = self.stretches.filter(col("key_count") > 0)
        return tuple(
            pending.agg(
                F.min("first_rank"), F.max(col("first_rank") + col("key_count") - 1)
            ).first()
        )


class Wave:
    """A batch of whole, consecutive chunks passed to a handler.

    Attributes:
        ordinals: the key columns.
        key_count, chunk_count, job_count: the wave's totals across all jobs.
        most_keys: the maximum number of keys for a single job in the wave.
        pause_secs: the longest throttle pause that any job requires after this wave.
        secs_left: the time from the start of the wave to the latest deadline of its jobs.
        least_secs_left: the time from the start of the wave to the earliest deadline.
    """

    def __init__(self, plan: Plan, slices: DataFrame):
        self._plan, self._slices = plan, slices
        stat_cols = {
            "job_count": lit(1),
            "most_keys": col("key_count"),
            "least_secs_left": col("secs_left"),
        }
        slice_stats = sorted(
            slices.withColumns(stat_cols).take(MAX_THREADS + 1),
            key=lambda row: row.first_rank,
        )
        self._are_few = len(slice_stats) <= MAX_THREADS
        self._can_broadcast = self._are_few and all(
            prev.last_rank < curr.first_rank for prev, curr in pairwise(slice_stats)
        )
        if not self._are_few:
            min_aggs = [
                F.min(name).alias(name) for name in ("first_rank", "least_secs_left")
            ]
            sum_aggs = [
                F.sum(name).alias(name)
                for name in ("key_count", "chunk_count", "job_count")
            ]
            max_aggs = [
                F.max(name).alias(name)
                for name in ("last_rank", "most_keys", "pause_secs", "secs_left")
            ]
            slice_stats = (
                slices.withColumns(stat_cols)
                .agg(*min_aggs, *sum_aggs, *max_aggs)
                .collect()
            )

        self._found = slice_stats
        self._spans = [(row.first_rank, row.last_rank) for row in slice_stats]
        self.ordinals = list(plan.ordinals)
        self.key_count = sum(row.key_count for row in slice_stats)
        self.chunk_count = sum(row.chunk_count for row in slice_stats)
        self.job_count = sum(row.job_count for row in slice_stats)
        self.most_keys = max((row.most_keys for row in slice_stats), default=0)
        self.pause_secs = max((row.pause_secs for row in slice_stats), default=0.0)
        self.secs_left = max((row.secs_left for row in slice_stats), default=0.0)
        self.least_secs_left = min(
            (row.least_secs_left for row in slice_stats), default=0.0
        )

    @cached_property
    def keys(self) -> DataFrame:
        """One row per job and key, with ``job_id``, ``iteration_num`` (its chunk) and the ordinals."""
        return self._sliced_keys.select(*_chunk_columns(), *columns(self.ordinals))

    @cached_property
    def scope(self) -> Column:
        """A range filter on the ordinals that matches all keys in the wave, for pruning reads of other tables."""
        return self._plan.key_ranges(self._spans)

    @cached_property
    def job_scope(self) -> Column:
        """A filter on ``job_id`` that matches all jobs in the wave."""
        return (
            col("job_id").isin([row.job_id for row in self._found])
            if self._are_few
            else lit(True)
        )

    def rows(self, *col_names: str) -> DataFrame:
        """Return the columns of ``keys`` plus ``col_names`` for every source row whose key is in the wave.

        The source is joined to the keys once per run, not once per wave.
        """
        extra_cols = [name for name in col_names if name not in self.ordinals]
        if conflicting_cols := [
            name for name in extra_cols if name.lower() in RESERVED_NAMES
        ]:
            raise ValueError(
                f"rename the source columns {conflicting_cols} in a view; a crawl uses those names"
            )
        if self.key_count == self._plan.key_count:
            df = self._plan.source_rows(extra_cols, self._spans, self.scope)
        else:
            df = self._plan.shelved_rows(extra_cols, self._spans)
        if self._can_broadcast:
            joined = self._with_broadcast_slices(df, self._slices)
        else:
            joined = lookup_join(
                df, self._sliced_keys.select(RANK_COL, _SLICE_COL), [RANK_COL]
            )
        return joined.select(*_chunk_columns(), *columns([*self.ordinals, *extra_cols]))

    def first_iterations(self) -> DataFrame:
        """Return the ``job_id`` and first ``iteration_num`` of each job in the wave."""
        first_iteration = F.min(coalesce("last_iteration_num", lit(0))) + 1
        return self._slices.groupBy("job_id").agg(
            first_iteration.alias("iteration_num")
        )

    def log_rows(self) -> DataFrame:
        """Return one log row per chunk, without worker or timestamps. A chunk's last key is identified by rank alone.

        ``keys_before`` is the chunk's key offset within the wave, with the chunks of all jobs in sequence.
        """
        slice_col = col(_SLICE_COL)
        offset = _offset_in_slice()
        chunk_index = div(offset, slice_col["chunk_size"])
        key_count = offset % slice_col["chunk_size"] + 1
        job_id, iteration_num = _chunk_columns()
        keys = self._keys_with(self._slices_in_a_row())
        last_keys = keys.filter(
            (key_count == slice_col["chunk_size"])
            | (col(RANK_COL) == slice_col["last_rank"])
        )
        return last_keys.select(
            job_id,
            iteration_num,
            when(chunk_index == 0, slice_col["last_iteration_num"])
            .otherwise(iteration_num - 1)
            .alias("resume_iteration_num"),
            tuple_text.to_text(
                key_tuple(self.ordinals), key_type(last_keys, self.ordinals)
            ).alias("chunk_last_tuple"),
            key_count.alias("key_count"),
            (
                slice_col["keys_so_far"]
                - slice_col["key_count"]
                + chunk_index * slice_col["chunk_size"]
            ).alias("keys_before"),
        )

    def _slices_in_a_row(self) -> DataFrame:
        """Return the slices with ``keys_so_far``, the running total of their key counts."""
        if not self._are_few:
            scan = OrderedScan(self._slices, ["first_rank", "job_id"])
            return scan.run(
                self._slices, {"keys_so_far": running_sum(col("key_count"))}
            )
        running_totals = accumulate(row.key_count for row in self._found)
        rows = [
            row.asDict() | {"keys_so_far": total}
            for row, total in zip(self._found, running_totals)
        ]
        return create_literal_df(
            self._slices.sparkSession,
            rows,
            f"{self._slices.schema.toDDL()}, keys_so_far bigint",
        )

    @cached_property
    def _sliced_keys(self) -> DataFrame:
        return self._keys_with(self._slices)

    def _keys_with(self, slices: DataFrame) -> DataFrame:
        keys = self._plan.keys(self._spans)
        if self._can_broadcast:
            return self._with_broadcast_slices(keys, slices)
        return join_keys_to_ranges(keys, slices, _SLICE_COL)

    def _with_broadcast_slices(self, df: DataFrame, slices: DataFrame) -> DataFrame:
        """Broadcast join ranked rows to at most ``MAX_THREADS`` disjoint slices, avoiding a shuffle.

        The block size is the average slice length, so there are at most three times as many blocks as slices.
        """
        block_size = -(-self.key_count // len(self._spans))
        blocks = explode(
            sequence(
                div(col("first_rank"), block_size), div(col("last_rank"), block_size)
            )
        )
        slices = slices.select(struct("*").alias(_SLICE_COL), blocks.alias("_block"))
        joined = df.withColumn("_block", div(col(RANK_COL), block_size)).join(
            broadcast(slices), "_block"
        )
        return joined.filter(_is_rank_in_range(_SLICE_COL))


def join_keys_to_ranges(
    keys: DataFrame,
    ranges: DataFrame,
    struct_name: str,
    hot_key_finder: HotKeyFinder | None = None,
) -> DataFrame:
    """Join each ranked key to every range that contains it, adding the range's row as the struct ``struct_name``.

    Ranges run from ``first_rank`` to ``last_rank``, with no restriction on their number, length or overlap. The
    join key is the rank block, so each range is compared with few keys outside it. The result includes ``BLOCK_COL``.
    """
    keys = keys.withColumn(BLOCK_COL, div(col(RANK_COL), _RANKS_PER_BLOCK))
    return lookup_join(
        _explode_range_blocks(ranges, struct_name),
        keys,
        [BLOCK_COL],
        find_hot=hot_key_finder,
    ).filter(_is_rank_in_range(struct_name))


class Crowding(NamedTuple):
    """Skew flags: whether range overlap can cause hot blocks in ``join_keys_to_ranges`` or hot keys in its output."""

    hot_blocks: bool
    hot_keys: bool

    @classmethod
    def of(cls, ranges: DataFrame) -> "Crowding":
        """Estimate skew from the ranges alone: a block's range count is an upper bound for each of its keys."""
        block_start = col(BLOCK_COL) * _RANKS_PER_BLOCK
        range_col = col("_range")
        key_count = least(
            range_col["last_rank"] + 1, block_start + _RANKS_PER_BLOCK
        ) - greatest(range_col["first_rank"], block_start)
        blocks = _explode_range_blocks(ranges, "_range").groupBy(BLOCK_COL)
        blocks = blocks.agg(
            F.count("*").alias("ranges"), F.sum(key_count).alias("keys")
        )
        max_overlap, *totals = (
            blocks.agg(F.max("ranges"), F.sum("ranges"), F.sum("keys"))
            .fillna(0)
            .first()
        )
        threshold_divisor = 2 * get_shuffle_partitions(ranges.sparkSession)
        return cls(
            *[
                max_overlap > max(FREQUENT_KEY_ROWS, total / threshold_divisor)
                for total in totals
            ]
        )


def _explode_range_blocks(ranges: DataFrame, struct_name: str) -> DataFrame:
    first_block, last_block = (
        div(col(struct_name)[bound], _RANKS_PER_BLOCK)
        for bound in ("first_rank", "last_rank")
    )
    return expand_ranges(
        ranges.select(struct("*").alias(struct_name)),
        first_block,
        last_block,
        BLOCK_COL,
    )


def _is_rank_in_range(struct_name: str) -> Column:
    return col(RANK_COL).between(
        col(struct_name)["first_rank"], col(struct_name)["last_rank"]
    )


def _offset_in_slice() -> Column:
    return col(RANK_COL) - col(_SLICE_COL)["first_rank"]


def _chunk_columns() -> tuple[Column, Column]:
    slice_col = col(_SLICE_COL)
    iteration_num = (
        coalesce(slice_col["last_iteration_num"], lit(0))
        + div(_offset_in_slice(), slice_col["chunk_size"])
        + 1
    )
    return slice_col["job_id"].alias("job_id"), iteration_num.alias("iteration_num")
