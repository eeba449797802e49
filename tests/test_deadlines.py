"""Tests for deadlines and throttling at default settings, scanned key ranges and logged timings."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from keystride.crawl import positions
from keystride.crawl.clock import ManualClock
from keystride.crawl.crawler import Crawler
from keystride.crawl.jobs import Job, register, register_threads
from keystride.crawl.watch import StaleRunError
from keystride.crawl.waves import RunReport
from keystride.monitor.activity import log_runs, peak_concurrency
from keystride.monitor.progress import progress_report
from tests.support import assert_rows_equal, create_pushdown_test_df

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
JOB = Job("copy", "app.numbers", ["id"], "app.copy", chunk_size=100)


def crawler(store, source, handler=lambda wave: None, **options) -> Crawler:
    return Crawler(store, {JOB.handler: handler}, {JOB.source: source}, **options)


def test_slow_run_stops_near_deadline_without_ranking_all_keys(
    spark, store, monkeypatch
):
    clock, ranked_counts = ManualClock(NOON), []

    class RankingSpy(positions.Ranking):
        def __init__(self, *args):
            super().__init__(*args)
            ranked_counts.append(self.count)

    monkeypatch.setattr(positions, "Ranking", RankingSpy)
    register(store, replace(JOB, start=(-1,), end=(99_999,)))
    slow_crawler = crawler(
        store,
        spark.range(100_000),
        lambda wave: clock.sleep(3 * wave.chunk_count),
        clock=clock,
    )
    report = slow_crawler.run("copy", deadline=NOON + timedelta(seconds=100))
    assert (
        report.out_of_time
        and not report.finished
        and 100 <= (clock.now() - NOON).total_seconds() <= 103
    )
    assert sum(ranked_counts) < 20_000
    remaining_secs = (
        progress_report(store.jobs.read(), store.log.read(), clock.now())
        .first()
        .approx_remaining_secs
    )
    assert remaining_secs == pytest.approx(3 * (1000 - report.chunk_count))

    assert crawler(store, spark.range(100_000)).run("copy").finished
    expected = [(i + 1, i or None, f"[{100 * i - 1}]") for i in range(1001)]
    assert_rows_equal(
        store.log.read().select(
            "iteration_num", "resume_iteration_num", "chunk_last_tuple"
        ),
        expected,
    )


def test_threads_planned_by_range_log_same_chunks_as_single_plan(spark, store):
    register_threads(store, replace(JOB, chunk_size=700), [None, (999,), None])
    range_crawler = crawler(
        store, spark.range(9000), clock=ManualClock(NOON), wave_keys=1000
    )
    assert range_crawler.run_threads("copy", NOON + timedelta(hours=1)) == RunReport(
        9000, 14, finished=True
    )
    expected_sizes = [(1, 700), (1, 300), (2, 0), *[(2, 700)] * 11, (2, 300)]
    assert_rows_equal(store.log.read().select("job_id", "key_count"), expected_sizes)


@pytest.mark.parametrize("follow", [False, True])
def test_run_stops_when_throttle_delay_exceeds_deadline(spark, store, follow):
    register(store, replace(JOB, throttle_secs=100))
    throttled_crawler = crawler(store, spark.range(400), clock=ManualClock(NOON))
    assert throttled_crawler.run(
        "copy", NOON + timedelta(seconds=50), follow
    ) == RunReport(100, 1)


def test_follow_mode_applies_every_throttle_delay(spark, store):
    register(store, replace(JOB, throttle_secs=100))
    clock = ManualClock(NOON)
    assert crawler(store, spark.range(300), clock=clock).run(
        "copy", follow=True
    ) == RunReport(300, 3, finished=True)
    assert clock.now() == NOON + timedelta(seconds=300)


def test_monitors_report_timings_and_concurrency_of_real_run(spark, store):
    register_threads(store, JOB, [None, (2000,), None])
    start_time = datetime.now(UTC)
    crawler(store, spark.range(5050), lambda wave: wave.keys.count()).run_threads(
        "copy"
    )
    wall_secs = (datetime.now(UTC) - start_time).total_seconds()
    log_df = store.log.read()
    fetch_secs, exec_secs = (
        log_runs(log_df).agg(F.sum("fetch_secs"), F.sum("exec_secs")).first()
    )
    assert fetch_secs > 0 and exec_secs > 0 and fetch_secs + exec_secs <= wall_secs
    assert peak_concurrency(store.jobs.read(), log_df).first().peak_chunks == 1


def test_bounded_run_scans_only_its_key_range(spark, store, tmp_path):
    register(store, replace(JOB, start=(249,), end=(399,)))
    source = create_pushdown_test_df(spark, tmp_path / "numbers.parquet", 200, 400)
    assert crawler(store, source, lambda wave: wave.rows().count()).run(
        "copy"
    ) == RunReport(150, 2, finished=True)


def test_stale_run_fails_before_calling_handler_or_writing_log(spark, store):
    source = spark.range(250)
    register(store, JOB, replace(JOB, name="other"), replace(JOB, name="bystander"))
    stale_run = crawler(store, source, pytest.fail).start("copy")
    crawler(store, source, lambda wave: crawler(store, source).run("bystander")).run(
        "copy"
    )
    with pytest.raises(StaleRunError, match="iteration 1"):
        stale_run.finish()
    with pytest.raises(StaleRunError):
        crawler(store, source, lambda wave: crawler(store, source).run("other")).run(
            "other"
        )
    assert_rows_equal(
        store.log.read().select("job_id", "iteration_num"), product([1, 2, 3], repeat=2)
    )
