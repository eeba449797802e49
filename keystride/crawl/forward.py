"""A forward-only crawl that runs once per period, such as nightly, over a growing table.

Each run processes every visible key above its position (a high-water mark). A period's starting position
is therefore the maximum key from all earlier periods, so any number of runs can be computed in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, max_by, when

from keystride.crawl.plan import Plan
from keystride.crawl.waves import Handler, WaveRunner
from keystride.functions.names import column, columns
from keystride.functions.numbers import ceil_div
from keystride.functions.tuples import has_non_null_key, key_tuple
from keystride.plans.joins import lookup_join
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.plans.scan import single_partition_key
from keystride.sources.scratch import materialize, temporary_directory


def get_period_positions(
    df: DataFrame, ordinals: Sequence[str], period: str
) -> DataFrame:
    """Return the ``before`` and ``after`` positions, as key structs, for each period with a non-null key."""
    max_keys_df = (
        df.filter(has_non_null_key(ordinals))
        .groupBy(column(period))
        .agg(F.max(key_tuple(ordinals)).alias("peak"))
    )
    prev_max = F.max("peak").over(_cumulative_period_window(period, -1))
    return max_keys_df.select(
        column(period),
        prev_max.alias("before"),
        greatest(prev_max, "peak").alias("after"),
    )


def _cumulative_period_window(period: str, frame_end: int) -> WindowSpec:
    """Build a cumulative window. A single partition is safe: there is one row per period regardless of table size."""
    window = Window.partitionBy(single_partition_key(column(period))).orderBy(
        column(period)
    )
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def is_late_arrival(ordinals: Sequence[str]) -> Column:
    """Return whether a row's key is at or below its period's starting position, ``before``."""
    return coalesce(key_tuple(ordinals) <= col("before"), lit(False))


def run_periods(
    source_df: DataFrame,
    ordinals: Sequence[str],
    period: str,
    job_id: int,
    chunk_size: int,
    runner: WaveRunner,
    handler: Handler,
) -> DataFrame:
    """Backfill a new job with one run per value of the source's ``period`` column, writing to a single log.

    Every run starts a new chunk. Returns one row per run: the period, ``key_count``,
    ``chunk_count``, ``last_iteration_num``, ``skipped_count`` (late-arriving keys, which are
    never processed) and ``after``, the run's final position.
    """
    if runner.log.exists() and not runner.log.read(col("job_id") == job_id).isEmpty():
        raise ValueError(
            f"job {job_id} has a log; go on with a normal run, or reset it first"
        )
    period_keys_df = source_df.filter(has_non_null_key(ordinals)).select(
        *columns([period, *ordinals])
    )
    with temporary_directory(source_df.sparkSession, "plan") as tmp_dir:
        ranking = Ranking(
            period_keys_df.distinct(), period_keys_df.columns, f"{tmp_dir}/keys"
        )
        runs_df = materialize(_runs(ranking.rows(), ordinals, period, chunk_size))
        rank_ranges_df = runs_df.select(
            lit(job_id).cast("long").alias("job_id"),
            "first_rank",
            "key_count",
            lit(chunk_size).alias("chunk_size"),
            (col("last_iteration_num") - col("chunk_count")).alias("chunks_before"),
            lit(None).cast("long").alias("last_iteration_num"),
            lit(0.0).alias("throttle_secs"),
            lit(None).cast("timestamp").alias("deadline_ts"),
        )
        key_count = runs_df.agg(F.sum("key_count")).first()[0] or 0
        runner.run(
            Plan(source_df, ordinals, ranking.rows, rank_ranges_df, key_count, tmp_dir),
            handler,
        )
    return runs_df.drop("first_rank")


def _runs(
    keys_df: DataFrame, ordinals: Sequence[str], period: str, chunk_size: int
) -> DataFrame:
    """Aggregate keys ranked by period and key into one row per period. A run processes its period's highest keys."""
    max_keys_df = keys_df.groupBy(column(period)).agg(
        *[max_by(column(name), RANK_COL).alias(name) for name in ordinals]
    )
    positions_df = materialize(get_period_positions(max_keys_df, ordinals, period))
    is_late = is_late_arrival(ordinals)
    return (
        lookup_join(keys_df, positions_df.drop("after"), [period])
        .groupBy(column(period))
        .agg(
            F.min(when(~is_late, col(RANK_COL))).alias("first_rank"),
            count_if(~is_late).alias("key_count"),
            ceil_div(count_if(~is_late), chunk_size).alias("chunk_count"),
            count_if(is_late).alias("skipped_count"),
        )
        .withColumn(
            "last_iteration_num",
            F.sum("chunk_count").over(_cumulative_period_window(period, 0)),
        )
        .join(positions_df.drop("before"), period)
    )
