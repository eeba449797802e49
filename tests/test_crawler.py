"""Tests for single jobs and threads: chunking, logging, deadlines, throttling, failures and changing sources."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from keystride.crawl import handlers, requests
from keystride.crawl.clock import ManualClock
from keystride.crawl.crawler import Crawler
from keystride.crawl.forward import run_periods
from keystride.crawl.jobs import (
    MAX_THREADS,
    Job,
    set_boundaries,
    register,
    register_threads,
)
from keystride.crawl.store import CrawlStore
from keystride.crawl.waves import RunReport, WaveRunner
from keystride.functions import tuple_text
from keystride.monitor import log_audits
from keystride.operators.keys import next_page
from keystride.operators.sequences import key_grid
from keystride.operators.splits import EvenSplit
from keystride.sources.scratch import glob_paths, get_scratch_root
from tests.support import (
    assert_rows_equal,
    create_df,
    get_query_plan,
    collect_rows,
    override_conf,
)

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
SCHEMA = "a long, b long"
KEYS = list(product([-3, 0, 9, 10], range(5)))
JOB = Job("copy", "app.source", ["a", "b"], "app.copy", chunk_size=3)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def source(spark):
    return create_df(
        spark, [*reversed(KEYS), *KEYS[:4], (None, 1), (9, None), (9, None)], SCHEMA
    )


@pytest.fixture
def target(store):
    return store.table("target", f"{SCHEMA}, iteration_num long", ["a", "b"])


@pytest.fixture
def crawler(store, source, target):
    def make_crawler(handler=None, source=source, **options):
        return Crawler(
            store,
            {JOB.handler: handler or handlers.make_insert_handler(target)},
            {JOB.source: source},
            **options,
        )

    return make_crawler


def collect_log_rows(store, *columns):
    log_df = store.log.read().orderBy("job_id", "iteration_num")
    return collect_rows(
        log_df.select(
            *columns
            or (
                "iteration_num",
                "resume_iteration_num",
                "chunk_last_tuple",
                "key_count",
            )
        )
    )


def make_crashing_handler(crash_after_waves, handler):
    handled_waves = []

    def handle(wave):
        handler(wave)
        handled_waves.append(wave)
        if len(handled_waves) == crash_after_waves:
            raise SimulatedCrash

    return handle


def test_chunks_match_keyset_pagination_and_rerun_is_noop(
    store, source, target, crawler
):
    register(store, JOB)
    assert crawler(wave_keys=10).run("copy") == RunReport(
        key_count=20, chunk_count=7, finished=True, null_key_rows=3
    )
    assert (
        crawler().run("copy") == RunReport(finished=True)
        and crawler().count_keyless("copy") == 3
    )

    pages, last_key = [], None
    while page := collect_rows(
        next_page(source, JOB.ordinals, 3, after=last_key)
        .orderBy("page_pos")
        .select("a", "b")
    ):
        pages.append(page)
        last_key = page[-1]
    assert_rows_equal(
        target.read(),
        [(*key, page_num) for page_num, page in enumerate(pages, 1) for key in page],
    )
    expected_log = [
        (i + 1, i or None, tuple_text.serialize(page[-1]), len(page))
        for i, page in enumerate(pages)
    ]
    assert collect_log_rows(store) == expected_log
    assert (
        log_audits.check_iteration_sequence(store.log.read())
        .filter("NOT is_consecutively_enumerated")
        .isEmpty()
    )
    assert (
        log_audits.check_key_order(store.log.read())
        .filter("NOT is_consecutively_executed")
        .isEmpty()
    )


def test_throttle_applies_per_chunk_and_deadline_is_checked_between_waves(
    store, target, crawler
):
    register(store, replace(JOB, throttle_secs=5))
    clock = ManualClock(NOON)

    def slow_handler(wave):
        handlers.make_insert_handler(target)(wave)
        clock.sleep(1)

    report = crawler(slow_handler, clock=clock, wave_keys=6, worker=44).run(
        "copy", NOON + timedelta(seconds=15)
    )
    assert (report.chunk_count, report.finished) == (4, False)
    chunk_times = [
        [NOON + timedelta(seconds=start + secs) for secs in (0, 0, 0.5)]
        for start in (0, 0.5, 11, 11.5)
    ]
    assert collect_log_rows(
        store, "process_id", "started_ts", "fetched_ts", "logged_ts"
    ) == [(44, *times) for times in chunk_times]
    assert crawler(clock=clock).run("copy").key_count == 8
    assert_rows_equal(target.read().drop("iteration_num"), KEYS)


def test_long_throttle_delay_reduces_wave_size(store, crawler):
    register(store, replace(JOB, chunk_size=5, throttle_secs=25))
    wave_sizes = []
    crawler(
        lambda wave: wave_sizes.append(wave.keys.count()), clock=ManualClock(NOON)
    ).run("copy")
    assert wave_sizes == [10, 10]


def test_run_started_after_deadline_logs_only_start_boundary(store, crawler):
    register(store, replace(JOB, start=(0, 2)))
    assert crawler(pytest.fail).run("copy", deadline=NOON) == RunReport()
    assert collect_log_rows(store) == [(1, None, "[0,2]", 0)]


def test_retry_after_post_write_crash_adds_no_duplicates_with_different_wave_size(
    store, target, crawler
):
    register(store, JOB)
    with pytest.raises(SimulatedCrash):
        crawler(
            make_crashing_handler(2, handlers.make_insert_handler(target)), wave_keys=9
        ).run("copy")
    assert (len(collect_log_rows(store)), target.read().count()) == (3, 18)
    crawler(wave_keys=6).run("copy")
    assert_rows_equal(target.read(), [(*key, i // 3 + 1) for i, key in enumerate(KEYS)])


def test_updated_start_boundary_is_applied_but_not_logged_until_reset(
    spark, store, target, crawler
):
    register(store, replace(JOB, end=(-3, 1)))
    crawler().run("copy")
    set_boundaries(store, "copy", (10, 2), None)
    crawler().run("copy")
    assert collect_log_rows(store) == [(1, None, "[-3,1]", 2), (2, 1, "[10,4]", 2)]
    requests.reset_logs(store, requests.request(spark, "reset_job", "copy"))
    crawler().run("copy")
    assert collect_log_rows(store) == [(1, None, "[10,2]", 0), (2, 1, "[10,4]", 2)]
    assert target.read().count() == 4


def test_thread_resumes_independently_after_run_threads_fails(store, target, crawler):
    register_threads(store, JOB, EvenSplit(-4, 11, threads=2, rest=(0,)).borders())
    with pytest.raises(SimulatedCrash):
        crawler(
            make_crashing_handler(2, handlers.make_insert_handler(target)), wave_keys=3
        ).run_threads("copy")
    assert crawler().run("copy --- thread #1").key_count == 7
    assert crawler().run_threads("copy").key_count == 7
    assert_rows_equal(
        target.read(), [(*key, i % 10 // 3 + 2) for i, key in enumerate(KEYS)]
    )


def test_max_threads_run_from_single_plan(spark, store, target, crawler):
    register_threads(store, JOB, EvenSplit(-1, 509, MAX_THREADS, rest=(1,)).borders())
    report = crawler(source=key_grid(spark, 510, 2).toDF("a", "b")).run_threads("copy")
    assert report == RunReport(
        key_count=1020, chunk_count=2 * MAX_THREADS, finished=True
    )
    assert_rows_equal(
        target.read(), [(i // 2, i % 2, i % 4 // 3 + 2) for i in range(1020)]
    )


def test_run_cleans_up_scratch_data(spark, store, crawler):
    register(store, JOB)
    paths_before = glob_paths(
        spark, f"{get_scratch_root(spark)}/*{spark.sparkContext.applicationId}/*"
    )
    crawler(lambda wave: wave.rows().count(), wave_keys=12).run("copy")
    assert (
        glob_paths(
            spark, f"{get_scratch_root(spark)}/*{spark.sparkContext.applicationId}/*"
        )
        == paths_before
    )


def test_even_split_may_exceed_upper_bound():
    assert EvenSplit(10000, 16000, 8, (0,)).borders()[-2:] == [(15250, 0), (16000, 0)]
    assert EvenSplit(0, 10, 4).borders() == [(0,), (3,), (6,), (9,), (12,)]


@pytest.mark.parametrize(
    ("follow", "picked_up"), [(False, []), (True, [(9, 7), (99, 0)])]
)
def test_rows_added_mid_run_are_processed_only_if_ahead_of_cursor_in_follow_mode(
    spark, store, target, crawler, follow, picked_up
):
    source_table = store.table("source", SCHEMA)
    source_table.append(create_df(spark, KEYS, SCHEMA))

    def handle_and_append(wave):
        handlers.make_insert_handler(target)(wave)
        source_table.append(
            create_df(spark, [(-9, 0), (9, 7), (99, 0)], SCHEMA), tag="added"
        )

    register(store, JOB)
    assert (
        crawler(handle_and_append, source_table.read, wave_keys=12)
        .run("copy", follow=follow)
        .finished
    )
    assert_rows_equal(target.read().drop("iteration_num"), KEYS + picked_up)


def test_run_periods_matches_incremental_nightly_runs(spark, store, tmp_path, crawler):
    rows = [
        (1, 5, 0),
        (1, 5, 1),
        (1, 5, 2),
        (1, 6, 0),
        (2, 4, 0),
        (2, 6, 0),
        (4, 5, 9),
        (4, 6, 1),
        (4, 6, 1),
    ]
    arrivals_df = create_df(spark, rows, f"night int, {SCHEMA}")
    register(store, JOB)
    for night in (1, 2, 4):
        crawler(source=arrivals_df.filter(col("night") <= night)).run("copy")

    backfill_store = CrawlStore(spark, str(tmp_path / "at-once"))
    runs_df = run_periods(
        arrivals_df,
        JOB.ordinals,
        "night",
        1,
        3,
        WaveRunner(backfill_store.log),
        lambda wave: None,
    )
    assert collect_log_rows(backfill_store) == collect_log_rows(store)
    assert_rows_equal(
        runs_df.select("night", "key_count", "skipped_count"),
        [(1, 4, 0), (2, 0, 2), (4, 1, 1)],
    )


def test_crawls_catalog_view_with_special_characters_in_column_names(spark, store):
    df = create_df(
        spark, [("b", NOON), ("a", NOON)], "`Kind.of` string, `due at` timestamp"
    )
    df.createOrReplaceTempView("odd_names")
    register(
        store, Job("odd", "odd_names", ["kind.OF", "due at"], "count", chunk_size=1)
    )
    counts = []
    Crawler(
        store,
        {"count": lambda wave: counts.append(wave.rows().filter(wave.scope).count())},
        wave_keys=1,
    ).run("odd")
    assert counts == [1, 1]
    assert collect_log_rows(store, "chunk_last_tuple") == [
        (f'["{kind}","2025-03-01 12:00:00.000000"]',) for kind in "ab"
    ]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"name": "other"}, "not registered"),
        ({"source": "app.gone"}, "no work source"),
        ({"handler": "app.gone"}, "no handler"),
        ({"ordinals": ["a", "bb"]}, "no column 'bb'"),
        ({"start": (1, "x")}, "no value of the ordinal b"),
    ],
)
def test_misconfigured_job_fails_before_processing(store, crawler, change, message):
    register(store, replace(JOB, **change))
    with pytest.raises((LookupError, ValueError), match=message):
        crawler(pytest.fail).run("copy")
    assert not store.log.exists()


@pytest.mark.parametrize(
    "change",
    [
        {"handler": "a`b"},
        {"ordinals": []},
        {"ordinals": ["a", "A"]},
        {"chunk_size": 0},
        {"start": (1,)},
        {"end": (1, None)},
    ],
)
def test_job_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(JOB, **change)


def test_job_names_are_unique_and_ids_are_not_reused(spark, store):
    store.log.append(create_df(spark, [(7, 1)], "job_id long, iteration_num long"))
    assert register(store, JOB) == [8]
    with pytest.raises(ValueError, match="already in use"):
        register(store, replace(JOB, name="new"), JOB)
    assert store.jobs.read().count() == 1


def test_chunk_is_not_logged_when_python_handler_fails(store, crawler):
    def process_chunk(keys):
        if keys["a"][0].as_py() == 10:
            raise ValueError("cannot handle this chunk")
        return keys.slice(0, 1)

    first_keys_table = store.table("firsts", key=["job_id", "iteration_num"])
    register(store, JOB)
    with pytest.raises(PythonException, match="cannot handle"):
        crawler(
            handlers.make_chunk_handler(first_keys_table, process_chunk, SCHEMA),
            wave_keys=12,
        ).run("copy")
    assert_rows_equal(
        first_keys_table.read(), [(1, i + 1, *KEYS[i * 3]) for i in range(4)]
    )
    assert len(collect_log_rows(store)) == 4


def test_upsert_resumes_after_crash_with_same_result(spark, store, crawler):
    changes = [
        (1, 0, "old", 1, 1),
        (1, 0, "new", 5, 2),
        (2, 0, "tie", 5, 3),
        (2, 0, None, 5, 4),
        (3, 0, "stale", 2, 5),
    ]
    source = create_df(spark, changes, f"{SCHEMA}, v string, version int, id int")
    replica = store.table(
        "copy", f"{SCHEMA}, v string, written int, merge_result string", ["a", "b"]
    )
    replica.append(
        create_df(
            spark,
            [(2, 0, "x", 2), (3, 0, "y", 2), (4, 0, "z", 2)],
            f"{SCHEMA}, v string, written int",
        )
    )
    upsert_handler = handlers.make_upsert_handler(
        replica, ["v"], version="version", tie_break="id", written="written"
    )
    register(store, replace(JOB, chunk_size=1))
    with pytest.raises(SimulatedCrash):
        crawler(make_crashing_handler(2, upsert_handler), source, wave_keys=1).run(
            "copy"
        )
    crawler(upsert_handler, source).run("copy")
    expected = [
        (1, 0, "new", 5, "inserted"),
        (2, 0, None, 5, "updated"),
        (3, 0, "y", 2, None),
        (4, 0, "z", 2, None),
    ]
    assert_rows_equal(replica.read(), expected)


@pytest.mark.parametrize("dies", ["before the delete", "after the delete"])
def test_archive_resumes_after_crash_without_data_loss_or_duplicates(
    spark, store, crawler, monkeypatch, dies
):
    live = store.table("live", SCHEMA, ["a"])
    archive = store.table("archive", f"{SCHEMA}, iteration_num long", ["a"])
    live.append(create_df(spark, [(1, 0), (1, 0), (2, 0), (3, 0), (8, 0)], SCHEMA))
    archive_handler = handlers.make_archive_handler(live, archive)

    def read_old_rows():
        return live.read(col("a") < 5).union(archive.read().drop("iteration_num"))

    register(store, replace(JOB, ordinals=["a"], chunk_size=2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if dies == "before the delete":
            patch.setattr(live, "delete", lambda keys: None)
        crawler(
            make_crashing_handler(1, archive_handler), read_old_rows, wave_keys=2
        ).run("copy")
    crawler(archive_handler, read_old_rows).run("copy")
    assert_rows_equal(live.read(), [(8, 0)])
    assert_rows_equal(archive.read(), [(1, 0, 1), (1, 0, 1), (2, 0, 1), (3, 0, 2)])
    assert collect_log_rows(store, "key_count") == [(2,), (1,)]


def test_large_key_set_is_not_broadcast_when_fetching_rows(spark, store, crawler):
    fetch_results = []

    def fetch_rows(wave):
        df = wave.rows("b")
        fetch_results.append(("SortMergeJoin" in get_query_plan(df), df.count()))

    register(store, replace(JOB, ordinals=["a"], chunk_size=1000))
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "400k"}):
        crawler(
            fetch_rows,
            spark.range(10_000).selectExpr("id AS a", "id AS b"),
            wave_keys=10_000,
        ).run("copy")
    assert fetch_results == [(True, 10_000)]
