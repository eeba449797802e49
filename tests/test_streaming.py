"""Tests for streaming restarts, batch replays, deadlines and micro-batch boundary edge cases."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from keystride.crawl.clock import ManualClock
from keystride.crawl.jobs import Job, register
from keystride.operators.running import AssocMax, Counter, RunningAggregator
from keystride.queries import streams, streams_sql
from keystride.sources.tables import SCHEMAS, read_table, get_table_path
from keystride.streaming import runner
from keystride.streaming.arrays import ArrayIngest
from keystride.streaming.crawl import (
    HighWaterMarkConsumer,
    crawl_new_keys,
    upsert_latest_records,
)
from keystride.streaming.feed import FileStreamSource
from keystride.streaming.monitor import monitor_progress
from keystride.streaming.runner import StreamRunConfig, append_batch
from keystride.streaming.running import RunningAggregateStream
from tests.support import assert_matches_sql, assert_rows_equal, create_df, collect_rows

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
HOUR = timedelta(hours=1)


def at_minute(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


class ManualStreamSource:
    """File stream source that lets a test add one micro-batch at a time."""

    def __init__(self, store, schema: str):
        self.feed = FileStreamSource(
            store.spark, f"{store.root}/inbox", schema, files_per_batch=1
        )

    def deliver(self, *rows: tuple):
        self.feed.deliver(
            create_df(self.feed.spark, rows, self.feed.schema).coalesce(1)
        )
        return self.feed.read()


class CrashingClock(ManualClock):
    """Clock that raises in sleep(), after a batch is written but before Spark commits it, to force a replay."""

    def sleep(self, seconds: float) -> None:
        raise OSError("power cut")


@pytest.fixture
def run(store) -> StreamRunConfig:
    return StreamRunConfig(f"{store.root}/checkpoint")


@pytest.fixture
def crash(run):
    def run_until_crash(start_stream) -> None:
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_stream(replace(run, clock=CrashingClock(NOON)))

    return run_until_crash


class BatchRecorder(dict):
    """Record the sorted values of each micro-batch, keyed by batch tag."""

    def note(self, batch_df, tag: str) -> None:
        self[tag] = sorted(value for (value,) in collect_rows(batch_df.fillna(-1)))

    def joined(self) -> list[int]:
        return [value for batch in self.values() for value in batch]


def test_table_replay_emits_all_rows_in_order(spark, store, run):
    df = spark.range(400).union(create_df(spark, [(None,)], "id long"))
    batches = BatchRecorder()
    for stream_df in FileStreamSource(
        spark, f"{store.root}/feed", "id long", bytes_per_batch=1
    ).replay(df, "id", batches=4):
        run.drain(stream_df, batches.note)
    assert len(batches) == 4 and batches.joined() == list(range(-1, 400))


def test_deadline_stops_stream_between_batches(spark, store, run):
    source = FileStreamSource(spark, f"{store.root}/feed", "id long")
    batches = BatchRecorder()
    source.deliver(spark.range(0, 400, numPartitions=8))
    stream_df = replace(source, files_per_batch=2).read()
    assert not replace(run, deadline=NOON).drain(stream_df, pytest.fail)
    assert not replace(
        run, pause_secs=60, deadline=at_minute(1), clock=ManualClock(NOON)
    ).drain(stream_df, batches.note)
    assert len(batches) == 2
    assert run.drain(stream_df, batches.note)
    assert len(batches) == 4 and sorted(batches.joined()) == list(range(400))


def test_uses_rocksdb_state_store_without_modifying_caller_session(spark, store, run):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    providers = []
    run.drain(
        ManualStreamSource(store, "k int").deliver((1,)),
        lambda batch_df, _: providers.append(batch_df.sparkSession.conf.get(conf_key)),
    )
    assert "RocksDB" in providers[0] and "RocksDB" not in spark.conf.get(conf_key)


def test_multi_file_table_is_streamed_in_place(
    spark, sample_dir, tmp_path, monkeypatch
):
    read_table(spark, sample_dir, "work_items").repartition(5).write.parquet(
        get_table_path(str(tmp_path), "work_items")
    )
    monkeypatch.setattr(FileStreamSource, "deliver", pytest.fail)
    assert_matches_sql(
        streams.stream_crawl(spark, str(tmp_path)), streams_sql.STREAM_CRAWL, sample_dir
    )


def test_keys_are_processed_exactly_once_across_batches_and_restart(store, run, crash):
    source = ManualStreamSource(store, "k int")
    target = store.table("target")
    null_key_table = store.table("keyless")
    stream_df = source.deliver((5,), (5,), (None,))
    crash(
        lambda crash_config: crawl_new_keys(
            stream_df,
            ["k"],
            lambda keys_df: keys_df,
            target,
            null_key_table,
            crash_config,
        )
    )
    crawl_new_keys(
        source.deliver((5,), (1,), (None,), (None,)),
        ["k"],
        lambda keys_df: keys_df,
        target,
        null_key_table,
        run,
    )
    assert_rows_equal(target.read(), [(1,), (5,)])
    assert_rows_equal(null_key_table.read(), [(None,)] * 3)


def test_upsert_is_idempotent_on_replay_and_keeps_latest_version(store, run, crash):
    source = ManualStreamSource(store, "k int, version int, v string")
    target = store.table("target", key=["k"])
    stream_df = source.deliver((1, 5, "new"), (1, 5, "new"), (2, 1, "first"))
    crash(
        lambda crash_config: upsert_latest_records(
            stream_df, ["v"], ["version"], target, crash_config
        )
    )
    upsert_latest_records(
        source.deliver((1, 4, "old"), (2, 2, None), (None, 9, "no key")),
        ["v"],
        ["version"],
        target,
        run,
    )
    assert_rows_equal(target.read(), [(1, "new", 3), (2, None, 2)])


def test_high_water_mark_advances_per_interval_not_per_batch(store, run, crash):
    source = ManualStreamSource(store, "k int, arrived timestamp")

    def create_consumer(stream_df):
        return HighWaterMarkConsumer(stream_df, ["k"], "arrived", HOUR, store.root)

    crash(
        create_consumer(
            source.deliver(
                (10, at_minute(5)), (50, at_minute(70)), (None, at_minute(70))
            )
        ).follow
    )
    source.deliver(
        (50, at_minute(70)),
        (None, at_minute(70)),
        (20, at_minute(80)),
        (10, at_minute(81)),
    )
    restarted = create_consumer(
        source.deliver((30, at_minute(200)), (51, at_minute(200)))
    )
    restarted.follow(run)
    expected = [(key, "processed") for key in (10, 50, 20, 51)] + [
        (10, "late"),
        (30, "late"),
        (None, "no_key"),
    ]
    assert_rows_equal(restarted.routed.read().select("k", "route"), expected)


def test_events_are_applied_in_order_exactly_once_after_crash(store, run, crash):
    source = ManualStreamSource(
        store, "session int, called timestamp, arrived timestamp, step long"
    )
    aggregator = RunningAggregator(
        [Counter("step"), AssocMax("step", {"peak": "step"})], ["called"], ["session"]
    )

    def create_aggregate_stream(stream_df):
        return RunningAggregateStream(
            stream_df, aggregator, "arrived", HOUR, store.root
        )

    def create_event(event_minute, arrival_minute, step):
        return 1, at_minute(event_minute), at_minute(arrival_minute), step

    crash(
        create_aggregate_stream(
            source.deliver(create_event(0, 0, 1), create_event(100, 100, 100))
        ).follow
    )
    late_event = create_event(30, 101, 7)
    out_of_order_event = create_event(10, 11, 7)
    stream_df = source.deliver(
        create_event(100, 100, 100),
        create_event(40, 100, 10),
        late_event,
        out_of_order_event,
        create_event(170, 170, -5),
    )
    restarted = create_aggregate_stream(stream_df)
    restarted.follow(run)
    assert_rows_equal(restarted.current().select("counter"), [(111,)])

    restarted.close()
    expected = [(1, 1, 1), (10, 11, 10), (100, 111, 100), (-5, 106, 100)]
    assert_rows_equal(restarted.outputs().select("step", "counter", "peak"), expected)
    assert_rows_equal(restarted.late.read(), [late_event, out_of_order_event])
    with pytest.raises(RuntimeError, match="closed"):
        restarted.follow(run)


def test_monitor_progress_counts_out_of_order_log_rows_exactly_once(store, run, crash):
    register(
        store, Job("copy", "app.t", ["id"], "app.copy", 10, start=(0,), end=(100,))
    )
    source = ManualStreamSource(store, SCHEMAS["crawl_iterations"])

    def create_log_row(iteration_num):
        return (
            1,
            iteration_num,
            None,
            f"[{iteration_num * 10}]",
            9,
            NOON,
            NOON,
            at_minute(iteration_num),
        )

    stream_df = source.deliver(create_log_row(3))
    crash(
        lambda crash_config: monitor_progress(
            stream_df, store.jobs.read(), store.root, crash_config
        )
    )
    progress_df = monitor_progress(
        source.deliver(create_log_row(1), create_log_row(2)),
        store.jobs.read(),
        store.root,
        run,
    ).read()
    assert_rows_equal(
        progress_df.select("log_rows", "approx_pct_progress", "approx_remaining_secs"),
        [(3, 30.0, 420.0)],
    )


def test_array_ingest_is_idempotent_on_restart_and_quarantines_malformed_json(
    store, run, crash
):
    source = ManualStreamSource(store, "id int, doc string")
    # The truncated JSON array is synthetic test data.
    crash(
        ArrayIngest(
            source.deliver((1, "[7, null]"), (2, " [8,"), (3, None)), "doc", store.root
        ).follow
    )
    restarted = ArrayIngest(source.deliver((4, "9")), "doc", store.root)
    restarted.follow(run)
    assert_rows_equal(
        restarted.elements.read().select("id", "element_ord", "v"),
        [(1, 0, "7"), (1, 1, "null"), (4, 0, "9")],
    )
    assert_rows_equal(restarted.quarantined.read(), [(2, " [8,")])


def test_bytes_per_batch_limits_batch_size(spark, store, run):
    source = FileStreamSource(spark, f"{store.root}/feed", "id long", bytes_per_batch=1)
    batches = BatchRecorder()
    source.deliver(spark.range(0, 30, numPartitions=3))
    run.drain(source.read(), batches.note)
    assert len(batches) == 3 and sorted(batches.joined()) == list(range(30))
    with pytest.raises(LookupError, match="nothing to stream"):
        replace(source, folder=f"{store.root}/misspelt").read()


def test_batch_loads_state_only_for_its_own_sessions(spark, store, run, monkeypatch):
    source = ManualStreamSource(
        store, "session long, called timestamp, arrived timestamp, step long"
    )
    aggregator = RunningAggregator([Counter("step")], ["called"], ["session"])
    state_row_counts = []
    original_resume = RunningAggregator.resume
    aggregate_stream = RunningAggregateStream(
        source.deliver((7, at_minute(5), at_minute(5), 1)),
        aggregator,
        "arrived",
        HOUR,
        store.root,
    )
    history_df = spark.range(100_000).select(
        col("id").alias("session"), lit(NOON).alias("called"), "id"
    )
    aggregate_stream.state.append(
        aggregator.final_state(
            aggregator.resume(history_df.withColumnRenamed("id", "step"), None)
        )
    )

    def resume_spy(self, df, state_df, like):
        state_row_counts.append(state_df.count())
        return original_resume(self, df, state_df, like)

    monkeypatch.setattr(RunningAggregator, "resume", resume_spy)
    aggregate_stream.follow(run)
    aggregate_stream.close()
    assert state_row_counts == [0, 1]
    assert_rows_equal(aggregate_stream.outputs().select("session", "counter"), [(7, 8)])


def test_append_batch_compacts_less_often_as_table_grows_and_stays_idempotent(
    spark, store, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_ABOVE", 2)
    table, change_counts = store.table("results"), []
    for batch_id in [*range(8), 0, 7]:
        append_batch(table, spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
        change_counts.append(len(table.changes()))
    assert change_counts == [1, 2, 1, 2, 3, 4, 1, 2, 2, 2]
    assert_rows_equal(table.read(), zip(range(8)))
