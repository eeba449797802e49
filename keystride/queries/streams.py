"""Streaming jobs, each using a standard table as its source.

Jobs that do not depend on arrival order read the table's files in place, or read from ``source`` if provided.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from keystride.crawl.clock import ManualClock
from keystride.operators.running import AssocMax, Counter, RowNumber, RunningAggregator
from keystride.queries.running import CALL_ORDER, SESSION_KEY
from keystride.queries.shared import AS_OF, KEY, with_product
from keystride.session import get_shuffle_partitions
from keystride.sources.scratch import generate_scratch_path
from keystride.sources.stored import StoredTable
from keystride.sources.tables import SCHEMAS, read_table, get_table_path
from keystride.streaming.arrays import ArrayIngest
from keystride.streaming.crawl import (
    HighWaterMarkConsumer,
    crawl_new_keys,
    upsert_latest_records,
)
from keystride.streaming.feed import FileStreamSource
from keystride.streaming.monitor import monitor_progress
from keystride.streaming.runner import StreamRunConfig
from keystride.streaming.running import RunningAggregateStream

# Minimum number of replay batches; more are used if batches would exceed the rows-per-partition target below.
BATCHES = 3
_BATCH_ROWS_PER_PARTITION = 4_000_000
ALLOWED_LATENESS = timedelta(hours=1)
POSITION_PERIOD = timedelta(hours=1)


def stream_crawl(
    spark: SparkSession, data_dir: str, source: FileStreamSource | None = None
) -> DataFrame:
    """Crawl work_items as a stream, writing each key and its product to the target once."""
    work_dir = generate_scratch_path(spark, "stream-crawl")
    items = _read_stream(spark, data_dir, "work_items", source).select(
        "item_id", *KEY, "arrived_ts"
    )
    target = StoredTable(spark, f"{work_dir}/target")
    crawl_new_keys(
        items,
        KEY,
        with_product,
        target,
        StoredTable(spark, f"{work_dir}/keyless"),
        _create_stream_run(work_dir),
    )
    return target.read()


def stream_deadline_restart(
    spark: SparkSession, data_dir: str, source: FileStreamSource | None = None
) -> DataFrame:
    """Upsert each key's latest record and row count from a throttled stream until a deadline, then restart it."""
    work_dir = generate_scratch_path(spark, "stream-upsert")
    order_cols = ["arrived_ts", "item_id"]
    items = _read_stream(spark, data_dir, "work_items", source).select(
        *KEY, "amount", *order_cols
    )
    target = StoredTable(spark, f"{work_dir}/target", key=KEY)
    deadline = AS_OF + timedelta(seconds=30)
    throttled_config = replace(
        _create_stream_run(work_dir),
        pause_secs=60,
        deadline=deadline,
        clock=ManualClock(AS_OF),
    )
    for run_config in (throttled_config, _create_stream_run(work_dir)):
        upsert_latest_records(
            items, ["item_id", "amount"], order_cols, target, run_config
        )
    return target.read()


def stream_behind_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each work item as 'processed', 'late' or 'no_key' using an event-time high-water mark."""
    work_dir = generate_scratch_path(spark, "stream-forward")
    ordinals = ["event_ts", "item_id"]
    for items in _replay_in_arrival_order(
        spark, data_dir, "work_items", ordinals, work_dir
    ):
        consumer = HighWaterMarkConsumer(
            items, ordinals, "arrived_ts", POSITION_PERIOD, work_dir
        )
        consumer.follow(_create_stream_run(work_dir))
    return consumer.routed.read().select("item_id", "event_ts", "route")


def stream_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's running counter after every on-time call, reordering out-of-order arrivals."""
    stream = _start_running_calls_stream(
        spark,
        data_dir,
        RunningAggregator([Counter("step_value")], CALL_ORDER, SESSION_KEY),
        "step_value",
    )
    return stream.outputs().select("call_id", "session_id", "counter")


def stream_assoc_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each session's current maximum and its associated values from the stream of calls."""
    carry_cols = {
        "holder_call_id": "call_id",
        "max_value": "dbl_value",
        "max_assoc_int": "assoc_int",
        "max_assoc_json": "assoc_json",
    }
    aggregator = RunningAggregator(
        [RowNumber("call_count"), AssocMax("dbl_value", carry_cols)],
        CALL_ORDER,
        SESSION_KEY,
    )
    stream = _start_running_calls_stream(
        spark, data_dir, aggregator, "dbl_value", "assoc_int", "assoc_json"
    )
    return stream.current().select("session_id", "call_count", *carry_cols)


def stream_progress_monitor(
    spark: SparkSession, data_dir: str, source: FileStreamSource | None = None
) -> DataFrame:
    """Maintain a table of per-job progress from the stream of log rows."""
    work_dir = generate_scratch_path(spark, "stream-progress")
    log = _read_stream(spark, data_dir, "crawl_iterations", source)
    progress = monitor_progress(
        log,
        read_table(spark, data_dir, "crawl_jobs"),
        work_dir,
        _create_stream_run(work_dir),
    )
    return progress.read().select(
        "job_id",
        "log_rows",
        "iteration_num",
        "chunk_last_tuple",
        "approx_pct_progress",
        "approx_remaining_secs",
    )


def stream_array_normalize(
    spark: SparkSession, data_dir: str, source: FileStreamSource | None = None
) -> DataFrame:
    """Normalize arrays as they arrive and return each array's status and element statistics."""
    work_dir = generate_scratch_path(spark, "stream-arrays")
    inputs = _read_stream(spark, data_dir, "array_inputs", source).select(
        "array_id", "received_ts", "value_array"
    )
    ingest = ArrayIngest(inputs, "value_array", work_dir)
    ingest.follow(_create_stream_run(work_dir))
    counts = (
        ingest.elements.read()
        .groupBy("array_id")
        .agg(
            count("*").alias("element_count"),
            count_if(col("json_type") == "number").alias("number_count"),
            F.max("element_ord").alias("last_element_ord"),
        )
    )
    statuses = ingest.receipts.read().select("array_id", "status")
    return statuses.join(counts, "array_id", "left").fillna(
        0, ["element_count", "number_count"]
    )


def _replay_in_arrival_order(
    spark: SparkSession, data_dir: str, table: str, columns: list[str], work_dir: str
) -> Iterator[DataFrame]:
    """Replay a table in ``arrived_ts`` order, yielding the streaming DataFrame after each batch arrives."""
    df = read_table(spark, data_dir, table).select(*columns, "arrived_ts")
    num_batches = max(
        BATCHES,
        df.count() // (_BATCH_ROWS_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    return FileStreamSource(spark, f"{work_dir}/feed", df.schema).replay(
        df, "arrived_ts", num_batches
    )


def _read_stream(
    spark: SparkSession, data_dir: str, table: str, source: FileStreamSource | None
) -> DataFrame:
    return (
        source
        or FileStreamSource(spark, get_table_path(data_dir, table), SCHEMAS[table])
    ).read()


def _create_stream_run(work_dir: str) -> StreamRunConfig:
    return StreamRunConfig(f"{work_dir}/checkpoint")


def _start_running_calls_stream(
    spark: SparkSession, data_dir: str, aggregator: RunningAggregator, *columns: str
) -> RunningAggregateStream:
    work_dir = generate_scratch_path(spark, "stream-calls")
    for calls in _replay_in_arrival_order(
        spark,
        data_dir,
        "session_calls",
        [*SESSION_KEY, *CALL_ORDER, *columns],
        work_dir,
    ):
        stream = RunningAggregateStream(
            calls, aggregator, "arrived_ts", ALLOWED_LATENESS, work_dir
        )
        stream.follow(_create_stream_run(work_dir))
    stream.close()
    return stream
