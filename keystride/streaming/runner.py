"""Run a streaming query over the available input, with throttling and a deadline."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keystride.crawl.clock import Clock
from keystride.sources.stored import StoredTable

# Tables that a stream reads repeatedly are compacted once they exceed this many commits.
COMPACT_ABOVE = 32
_POLL_SECS = 0.02
# State grows with key cardinality, so store it on disk (RocksDB) unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamRunConfig:
    """Settings for a streaming run. A later run with the same ``checkpoint`` directory reads only new input.

    The run pauses for ``pause_secs`` after each micro-batch. It ends when the input available at startup
    has been processed, or between batches once ``deadline`` has passed.
    """

    checkpoint: str
    pause_secs: float = 0
    deadline: datetime | None = None
    clock: Clock = field(default_factory=Clock)

    def drain(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> bool:
        """Call ``handler(batch_df, tag)`` for each micro-batch; return False if the deadline ended the run.

        The last batch before a stop or crash may be replayed, with the same rows and the same tag.
        """
        if self.clock.is_past(self.deadline):
            return False
        deadline_exceeded = threading.Event()
        stop_requested = threading.Event()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")
            self.clock.sleep(self.pause_secs)
            if self.clock.is_past(self.deadline):
                # Block until the query is stopped so that the next batch cannot start.
                deadline_exceeded.set()
                stop_requested.wait()
                while query.isActive:
                    time.sleep(_POLL_SECS)

        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        with _STARTING, _temporary_conf_defaults(stream.sparkSession, _STATE_DEFAULTS):
            query = (
                writer.foreachBatch(process_batch).trigger(availableNow=True).start()
            )
        try:
            while not deadline_exceeded.is_set():
                if query.awaitTermination(_POLL_SECS):
                    return True
            return False
        finally:
            stop_requested.set()
            query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query started in this context keeps its own copy."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def upsert_batch(table: StoredTable, rows: DataFrame, tag: str = "") -> None:
    """Upsert a micro-batch, compacting as needed to keep reads fast in long-running streams."""
    table.upsert(rows, tag)
    table.compact(above=COMPACT_ABOVE)


def append_batch(table: StoredTable, rows: DataFrame, tag: str) -> None:
    """Append a micro-batch, occasionally compacting the accumulated small commits into one."""
    table.append(rows, tag)
    table.compact_when_doubled(above=COMPACT_ABOVE)


def drain_batch(batch_df: DataFrame) -> None:
    """Consume a replayed batch whose output is already stored; Spark commits state only when the batch is read."""
    batch_df.write.format("noop").mode("append").save()
