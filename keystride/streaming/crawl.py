"""Incremental crawls over streaming input."""

from collections.abc import Callable, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from keystride.crawl.forward import is_late_arrival, get_period_positions
from keystride.functions.names import column, columns
from keystride.functions.times import period_number
from keystride.functions.tuples import has_non_null_key, key_tuple
from keystride.plans.joins import lookup_join
from keystride.sources.scratch import materialize, temporary_directory
from keystride.sources.stored import StoredTable
from keystride.streaming.runner import (
    COMPACT_ABOVE,
    StreamRunConfig,
    append_batch,
    drain_batch,
    upsert_batch,
)


def crawl_new_keys(
    stream: DataFrame,
    ordinals: Sequence[str],
    handler: Callable[[DataFrame], DataFrame],
    target: StoredTable,
    null_key_table: StoredTable,
    config: StreamRunConfig,
) -> bool:
    """Append ``handler(keys)`` to the target for each micro-batch's previously unseen keys.

    Seen keys are tracked in Spark's state store, so batches do not need to read the target. Deduplication uses
    an aggregation because, unlike ``dropDuplicates``, it pre-aggregates hot keys before the shuffle. Rows with
    a null ordinal cannot be crawled; they pass through the same aggregation and are appended to ``null_key_table``.
    """

    @arrow_udf("long")
    def get_batch_id(values: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(values),
        )

    has_key = has_non_null_key(ordinals)
    batch_id = col("_batch")
    null_key_row = when(
        ~has_key, struct(batch_id, key_tuple(stream.columns).alias("row"))
    ).alias("_aside")
    seen_df = stream.withColumn("_batch", get_batch_id(has_key)).groupBy(
        *columns(ordinals), null_key_row
    )
    seen_df = seen_df.agg(
        (F.min(batch_id) == F.max(batch_id)).alias("_is_new"),
        count("*").alias("_copies"),
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with temporary_directory(batch_df.sparkSession, "batch") as temp_dir:
            new_df = materialize(batch_df.filter("_is_new"), f"{temp_dir}/new")
            null_key_df = new_df.filter(~has_key).withColumn(
                "_copy", explode(sequence(lit(1), "_copies"))
            )
            append_batch(null_key_table, null_key_df.select("_aside.row.*"), tag)
            append_batch(
                target, handler(new_df.filter(has_key).select(*columns(ordinals))), tag
            )

    return config.drain(seen_df, process_batch, mode="update")


def upsert_latest_records(
    stream: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    target: StoredTable,
    config: StreamRunConfig,
) -> bool:
    """Upsert each key's ``row_count`` and the ``value_cols`` of its latest record into the target.

    Aggregates are held in Spark's state store and only changed keys are written. They are written as
    totals rather than increments, so replaying a batch is idempotent.
    """
    totals_df = (
        stream.filter(has_non_null_key(target.key))
        .groupBy(*columns(target.key))
        .agg(
            max_by(key_tuple(value_cols), key_tuple(order_by)).alias("_newest"),
            count("*").alias("row_count"),
        )
        .select(*columns(target.key), "_newest.*", "row_count")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if target.has(tag):
            drain_batch(batch_df)
        upsert_batch(target, batch_df, tag)

    return config.drain(totals_df, process_batch, mode="update")


class HighWaterMarkConsumer:
    """Consumes a stream forward-only, routing rows that arrive behind the high-water mark separately.

    The high-water mark advances to the maximum key seen so far at the end of each ``period`` of arrival
    time. The stream must be ordered by ``arrival_col``; given that, batch boundaries do not affect the
    result. Rows that are identical in all columns are deduplicated.

    Attributes:
        routed: the rows, partitioned by ``route``: 'processed', 'late' or 'no_key'.
        peaks: the maximum key per period, from which the high-water mark at any time is derived.
    """

    def __init__(
        self,
        stream: DataFrame,
        ordinals: Sequence[str],
        arrival_col: str,
        period: timedelta,
        folder: str,
    ):
        spark = stream.sparkSession
        routed_schema = stream.schema.toNullable().add("route", "string")
        self.stream = stream
        self.ordinals = list(ordinals)
        self.arrival = arrival_col
        self._period = period_number(column(arrival_col), period).alias("_period")
        self.routed = StoredTable(
            spark, f"{folder}/routed", routed_schema, partition_by="route"
        )
        self.peaks = StoredTable(spark, f"{folder}/peaks")

    def follow(self, config: StreamRunConfig) -> bool:
        """Route all available input."""
        return config.drain(self.stream, self._route)

    def _route(self, batch_df: DataFrame, tag: str) -> None:
        arrival_ts = column(self.arrival)
        has_key = has_non_null_key(self.ordinals)
        max_key = F.max(when(has_key, key_tuple(self.ordinals))).alias("peak")
        self.peaks.append(
            batch_df.groupBy(self._period).agg(
                max_key, F.min(arrival_ts).alias("first_arrival")
            ),
            tag,
        )
        self.peaks.compact(above=COMPACT_ABOVE)
        (min_arrival_micros,) = (
            self.peaks.read_change(tag).agg(unix_micros(F.min("first_arrival"))).first()
        )
        if min_arrival_micros is None:
            return

        # Duplicates have the same arrival time, so only the tail of earlier batches needs to be checked.
        seen_df = self.routed.read(
            arrival_ts >= timestamp_micros(lit(min_arrival_micros))
        )
        new_df = (
            batch_df.unionByName(seen_df, allowMissingColumns=True)
            .groupBy(*columns(batch_df.columns))
            .agg(count("route").alias("_times_routed"))
            .filter(col("_times_routed") == 0)
            .select(*columns(batch_df.columns), self._period)
        )
        high_water_marks = get_period_positions(
            self.peaks.read().select("_period", "peak.*"), self.ordinals, "_period"
        )
        joined_df = lookup_join(
            new_df,
            high_water_marks,
            ["_period"],
            "left",
            like=batch_df.select(self._period),
        )
        route = (
            when(~has_key, "no_key")
            .when(is_late_arrival(self.ordinals), "late")
            .otherwise("processed")
        )
        append_batch(self.routed, joined_df.withColumn("route", route), tag)
