"""Tests for backfill and sync crash recovery, and for log pruning."""

from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest

from keystride.crawl.pruning import prune_log
from keystride.crawl.repairs import RepairJob
from keystride.plans.joins import no_hot_keys
from keystride.queries.crawls import crawl_sync_target
from keystride.sources import stored
from tests.support import assert_rows_equal, create_df

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
SCHEMA = "id long, v string"


@pytest.fixture
def crash_before_second_log(store, monkeypatch):
    """Fail only the second log append, which happens after the second batch of changes is written."""
    original_append, calls = store.log.append, []

    def failing_append(df):
        calls.append(df)
        if len(calls) == 2:
            raise OSError("power cut")
        original_append(df)

    monkeypatch.setattr(store.log, "append", failing_append)


def test_backfill_logs_each_chunk_once_after_crash(
    spark, store, crash_before_second_log
):
    target = store.table("target", f"{SCHEMA}, iteration_num long", ["id"])
    target.append(create_df(spark, [(2, "old")], SCHEMA))
    source_df = create_df(spark, [(i, "new") for i in range(6)], SCHEMA)
    with pytest.raises(OSError, match="power cut"):
        RepairJob(store, "backfill", chunk_size=2, wave_keys=2).backfill(
            source_df, target
        )
    RepairJob(store, "backfill", chunk_size=2).backfill(source_df, target)
    assert_rows_equal(
        store.log.read().select("iteration_num", "chunk_last_tuple"),
        [(1, "[1]"), (2, "[4]"), (3, "[5]")],
    )
    assert_rows_equal(
        target.read().drop("v"), [(0, 1), (1, 1), (2, None), (3, 2), (4, 2), (5, 3)]
    )


def test_sync_recovers_from_crash_and_is_idempotent(
    spark, store, crash_before_second_log
):
    target = store.table("target", SCHEMA, ["id"])
    source_rows = [(0, "new"), (1, None), (3, None), (5, "same"), (6, "b")]
    target.append(
        create_df(
            spark,
            [(1, None), (2, "gone"), (3, "a"), (4, "gone"), (5, "same"), (6, None)],
            SCHEMA,
        )
    )
    source_df = create_df(spark, source_rows, SCHEMA)
    with pytest.raises(OSError, match="power cut"):
        RepairJob(store, "sync", chunk_size=2, wave_keys=2).sync(
            source_df, target, ["v"]
        )
    changes_df = RepairJob(store, "sync", chunk_size=2).sync(source_df, target, ["v"])
    expected_changes = [
        (0, "inserted", 1),
        (2, "deleted", 1),
        (3, "updated", 2),
        (4, "deleted", 2),
        (6, "updated", 3),
    ]
    assert_rows_equal(changes_df, expected_changes)
    assert_rows_equal(target.read(), source_rows)
    assert (
        RepairJob(store, "sync again", chunk_size=2)
        .sync(source_df, target, ["v"])
        .isEmpty()
    )
    assert_rows_equal(
        store.log.read().select("iteration_num", "key_count"), [(1, 2), (2, 2), (3, 1)]
    )


def test_sync_and_purge_merge_target_once_without_hot_key_sampling(
    spark, awkward_dir, monkeypatch
):
    join_spy = Mock(wraps=stored.lookup_join)
    monkeypatch.setattr(stored, "lookup_join", join_spy)
    crawl_sync_target(spark, awkward_dir)
    assert join_spy.call_count == 1
    assert join_spy.call_args.kwargs["find_hot"] is no_hot_keys


@pytest.mark.parametrize(
    ("before", "wanted", "after"),
    [
        ([], [(1, None)], [(1, None)]),
        ([(1, "gone")], [], []),
        (
            [(1, None), (2, "a"), (3, "gone")] * 2,
            [(1, None), (2, None)],
            [(1, None), (2, None)] * 2,
        ),
    ],
    ids=["empty_target", "empty_source", "repeated_keys"],
)
def test_compacting_sync_handles_empty_tables_and_duplicate_keys(
    spark, store, before, wanted, after
):
    target = store.table("target", SCHEMA, ["id"])
    target.append(create_df(spark, before, SCHEMA))
    RepairJob(store, "sync", chunk_size=2).sync(
        create_df(spark, wanted, SCHEMA), target, ["v"], compact=True
    )
    assert len(target.changes()) == 1
    assert_rows_equal(target.read(), after)


def test_compacting_sync_fails_on_null_key_and_retains_original_rows(spark, store):
    target = store.table("target", SCHEMA, ["id"])
    original_rows = [(None, "keyless"), (1, "old")]
    target.append(create_df(spark, original_rows, SCHEMA), tag="load")
    with pytest.raises(RuntimeError, match="still differs"):
        RepairJob(store, "sync", chunk_size=2).sync(
            create_df(spark, [(1, "new")], SCHEMA), target, ["v"], compact=True
        )
    assert_rows_equal(target.read(), [(None, "keyless"), (1, "new")])
    assert_rows_equal(target.read_change("load"), original_rows)


def test_prune_log_physically_deletes_rows_and_is_idempotent(spark, store):
    old_ts, new_ts = NOON - timedelta(days=1), NOON
    rows = [
        (1, 1, None, 7, old_ts),
        (1, 2, 1, 8, old_ts),
        (1, 3, 2, 8, old_ts),
        (1, 5, 4, 7, new_ts),
        (1, 6, 3, 8, old_ts),
    ]
    schema = "job_id long, iteration_num long, resume_iteration_num long, process_id long, logged_ts timestamp"
    store.log.append(create_df(spark, [*rows, (2, 1, None, 7, old_ts)], schema))
    for _ in range(2):
        assert prune_log(store.log, before=NOON) == []
        on_disk_df = spark.read.parquet(store.log.path).select(
            "job_id", "iteration_num", "resume_iteration_num"
        )
        assert_rows_equal(
            on_disk_df, [(1, 2, None), (1, 5, 4), (1, 6, None), (2, 1, None)]
        )
