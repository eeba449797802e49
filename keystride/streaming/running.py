"""Running aggregates over an out-of-order stream with bounded lateness.

A stateful operator would send all rows of a skewed partition through a single task. Instead, each
micro-batch uses the same distributed scan as a static table, initialized from a persisted state table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from keystride.functions.names import column, columns
from keystride.functions.times import to_micros, micros_between
from keystride.operators.running import RunningAggregator
from keystride.sources.scratch import materialize, temporary_directory
from keystride.sources.stored import StoredTable
from keystride.streaming.runner import StreamRunConfig, append_batch, upsert_batch

_CLOSED = "closed"


class RunningAggregateStream:
    """Applies ``aggregator`` to a stream ordered by ``arrival_col``.

    The first ``order_by`` column is the event time. Rows that arrive more than ``lateness`` after their event
    time are late and excluded from the aggregates. Other rows are buffered until no on-time row can precede them.
    Rows are deduplicated on the partition and ordering columns.

    Attributes:
        results: each processed row, exactly once, with the aggregate state after it.
        late: the late rows, including any that arrived after the watermark had passed their event time.
        state: one row per partition, from which the next batch resumes.
        waiting: buffered rows that have not been processed yet.
    """

    def __init__(
        self,
        stream: DataFrame,
        aggregator: RunningAggregator,
        arrival_col: str,
        lateness: timedelta,
        folder: str,
    ):
        spark = stream.sparkSession
        schema = stream.schema.toNullable()
        self.stream = stream
        self.running = aggregator
        self.arrival = arrival_col
        self.lateness = lateness
        self.results = StoredTable(spark, f"{folder}/results")
        self.late = StoredTable(spark, f"{folder}/late", schema)
        self.state = StoredTable(spark, f"{folder}/state", key=aggregator.partition_by)
        self.waiting = StoredTable(spark, f"{folder}/waiting", schema)

    def follow(self, config: StreamRunConfig) -> bool:
        """Process all available input. The most recent rows stay buffered for the next run."""
        if self.results.has(_CLOSED):
            raise RuntimeError(f"the stream into {self.results.path} was closed")
        return config.drain(self.stream, self._take)

    def close(self) -> None:
        """Mark the end of the stream and flush the buffered rows."""
        self._apply(self.waiting.read(), lit(True), _CLOSED)

    def outputs(self) -> DataFrame:
        """Return the processed rows with their running aggregate values."""
        return self.running.outputs(self.results.read())

    def current(self) -> DataFrame:
        """Return the ordering columns and aggregate values of the last processed row in each partition."""
        return self.running.outputs(self.state.read())

    def _take(self, batch_df: DataFrame, tag: str) -> None:
        if self.waiting.has(tag):
            return
        event_ts = column(self.running.order_by[0])
        arrival_ts = column(self.arrival)
        is_on_time = coalesce(
            micros_between(event_ts, arrival_ts) <= to_micros(self.lateness), lit(False)
        )
        buffered_df = self.waiting.read()
        # The latest on-time arrival is always still buffered, so it does not need to be stored separately.
        arrival_micros = when(is_on_time, unix_micros(arrival_ts))
        combined_df = buffered_df.withColumn("_waits", lit(True)).unionByName(
            batch_df, allowMissingColumns=True
        )
        prev_max, new_max = combined_df.agg(
            F.max(when(col("_waits"), arrival_micros)), F.max(arrival_micros)
        ).first()

        is_accepted = is_on_time & ~self._is_settled(prev_max)
        append_batch(self.late, batch_df.filter(~is_accepted), tag)
        self._apply(
            batch_df.filter(is_accepted).unionByName(buffered_df),
            self._is_settled(new_max),
            tag,
        )

    def _is_settled(self, arrival_micros: int | None) -> Column:
        """Return whether a row's event time is behind the watermark, so no future on-time row can precede it."""
        if arrival_micros is None:
            return lit(False)
        return column(self.running.order_by[0]) < timestamp_micros(
            lit(arrival_micros - to_micros(self.lateness))
        )

    def _apply(self, df: DataFrame, is_ready: Column, tag: str) -> None:
        """Write results, then state, then the buffer, so each step can be retried from the preceding ones."""
        ready_df = df.filter(is_ready)
        deduped_df = ready_df.dropDuplicates(
            [*self.running.partition_by, *self.running.order_by]
        )
        with temporary_directory(df.sparkSession, "batch") as temp_dir:
            append_batch(
                self.results,
                self.running.resume(
                    deduped_df, self._state_for(ready_df, temp_dir), like=ready_df
                ),
                tag,
            )
        upsert_batch(
            self.state, self.running.final_state(self.results.read_change(tag)), tag
        )
        self.waiting.replace(df.filter(~is_ready), tag)

    def _state_for(self, df: DataFrame, folder: str) -> DataFrame | None:
        """Return the saved state for the partitions in ``df``.

        The partition keys are materialized so that the optimizer has a size estimate for planning the join.
        """
        if not self.state.exists():
            return None
        partition_keys = materialize(
            df.select(*columns(self.running.partition_by)).distinct(),
            f"{folder}/touched",
        )
        return self.state.read(among=partition_keys)
