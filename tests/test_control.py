"""Tests for job sets, the task queue, bulk requests and the CLI."""

import sys
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from keystride import cli
from keystride.crawl import requests, waves
from keystride.crawl.clock import ManualClock
from keystride.crawl.crawler import Crawler
from keystride.crawl.handlers import make_insert_handler
from keystride.crawl.job_set import JobSet
from keystride.crawl.jobs import MAX_THREADS, Job, register, register_threads
from keystride.crawl.split_requests import register_splits
from keystride.crawl.tasks import get_runnable_workloads, run_due_tasks
from keystride.crawl.watch import StaleRunError
from keystride.crawl.waves import RunReport, WaveRunner
from keystride.monitor.log_audits import load_log
from keystride.queries.shared import create_seeded_store
from keystride.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_df,
    create_pushdown_test_df,
    collect_rows,
)

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
TASKS_SCHEMA = (
    "task_id long, crawler_job_id long, wait_until_ts timestamp, deadline_ts timestamp"
)


def job(name: str, handler: str = "app.copy", **settings) -> Job:
    return Job(name, "app.numbers", ["id"], handler, chunk_size=4, **settings)


def test_overlapping_jobs_process_their_own_keys_and_rerun_is_noop(spark, store):
    days = [NOON + timedelta(days=day) for day in range(3)]
    source = create_df(
        spark,
        [(kind, day) for kind in "ab" for day in days],
        "kind string, at timestamp",
    )
    ranges = {
        "all": (None, None),
        "middle": (("a", days[1]), ("b", days[0])),
        "inverted": (("b", NOON), ("a", NOON)),
    }
    bounded_jobs = [
        Job(name, "app.t", source.columns, "h", 4, None, *bounds)
        for name, bounds in ranges.items()
    ]
    register(store, *bounded_jobs, job("x"))
    target = store.table("target", key=["job_id", *source.columns])

    def load_jobs() -> JobSet:
        return JobSet.on(
            source, "app.t", source.columns, store.jobs.read(), store.log.read()
        )

    assert_rows_equal(load_jobs().not_runnable(), [(4, "other_source")])
    assert load_jobs().run(
        WaveRunner(store.log, wave_keys=4), make_insert_handler(target)
    ) == RunReport(8, 3, finished=True)
    assert load_jobs().run(WaveRunner(store.log), pytest.fail) == RunReport(
        finished=True
    )
    assert_rows_equal(
        target.read(col("job_id") == 2), [(2, 2, "a", days[2]), (2, 2, "b", days[0])]
    )
    log_df = store.log.read().select("job_id", "iteration_num", "key_count")
    assert_rows_equal(log_df, [(1, 1, 4), (1, 2, 2), (2, 1, 0), (2, 2, 2), (3, 1, 0)])


@pytest.mark.parametrize(("job_count", "step"), [(3, 20), (3, 1), (MAX_THREADS + 5, 2)])
def test_jobs_receive_their_source_rows_regardless_of_job_count_and_overlap(
    spark, store, without_broadcasts, job_count, step
):
    rows = [(key, copy) for key in range(600) for copy in range(300 if key == 7 else 1)]
    starts = {job_id: job_id * step for job_id in range(1, job_count + 1)}
    register(
        store,
        *[
            job(str(job_id), start=(start,), end=(start + 10,))
            for job_id, start in starts.items()
        ],
    )
    source = create_df(spark, rows, "id long, copy int")
    handled_rows = []
    jobs = JobSet.on(source, "app.numbers", ["id"], store.jobs.read(), store.log.read())

    report = jobs.run(
        WaveRunner(store.log, wave_keys=8),
        lambda wave: handled_rows.extend(collect_rows(wave.rows("copy"))),
    )
    assert report == RunReport(
        key_count=10 * job_count, chunk_count=3 * job_count, finished=True
    )
    assert sorted(handled_rows) == [
        (job_id, (key - start - 1) // 4 + 2, key, copy)
        for job_id, start in starts.items()
        for key, copy in rows
        if start < key <= start + 10
    ]


def test_task_failures_are_isolated_and_deadlines_apply_per_task(spark, store):
    def failing_handler(wave):
        raise OSError("the target is gone")

    throttled_jobs = [job(name, throttle_secs=10) for name in ("long", "short")]
    register(
        store, job("raises", "app.broken"), job("unknown", "app.gone"), *throttled_jobs
    )
    soon = NOON + timedelta(seconds=5)
    later = NOON + timedelta(hours=1)
    tasks = [
        (1, 1, NOON, later),
        (2, 2, NOON, later),
        (3, 3, NOON, later),
        (4, 4, NOON, soon),
        (5, None, NOON, later),
    ]
    store.tasks.append(create_df(spark, [*tasks, (6, 3, later, later)], TASKS_SCHEMA))
    handlers = {"app.copy": lambda wave: None, "app.broken": failing_handler}
    crawler = Crawler(
        store,
        handlers,
        {"app.numbers": spark.range(8)},
        clock=ManualClock(NOON),
        worker=9,
        wave_keys=4,
    )

    outcomes_df = run_due_tasks(
        store, get_runnable_workloads(crawler), crawler.runner
    ).select("task_id", "outcome", "key_count")
    assert_rows_equal(
        outcomes_df,
        [
            (1, "failed", 0),
            (2, "failed", 0),
            (3, "done", 8),
            (4, "done", 4),
            (5, "no_job", 0),
        ],
    )
    run_info = (9, NOON, NOON + timedelta(seconds=20))
    assert_rows_equal(
        store.tasks.read().select(
            "task_id", "error_occurred", "process_id", "started_ts", "ended_ts"
        ),
        [
            (1, 1, *run_info),
            (2, 1, *run_info),
            (3, None, *run_info),
            (4, None, *run_info),
            (5, None, *run_info),
            (6, None, None, None, None),
        ],
    )


def test_split_requests_are_applied_once_or_rejected_with_reason(spark, awkward_dir):
    store = create_seeded_store(spark, awkward_dir, "test", "crawl_jobs")
    requests_df = read_table(spark, awkward_dir, "split_requests")
    accepted_df = register_splits(store, requests_df).select("request_id").distinct()
    rejected_df = store.table("refused_split_requests").read()
    assert_rows_equal(
        accepted_df.union(rejected_df.select("request_id")),
        collect_rows(requests_df.select("request_id")),
    )
    assert rejected_df.select("reason").distinct().dropna().count() == 7
    assert register_splits(store, requests_df).isEmpty()


def test_boundary_requests_are_idempotent_and_preserve_other_settings(
    spark, awkward_dir
):
    store = create_seeded_store(spark, awkward_dir, "test", "crawl_jobs")
    requests_df = read_table(spark, awkward_dir, "job_requests")
    boundary_cols = ("boundary_start_tuple", "boundary_end_tuple")
    original_df = store.jobs.read()
    requests.set_boundaries(store, requests_df)
    updated_df = store.jobs.read()
    requests.set_boundaries(store, requests_df)
    assert_rows_equal(store.jobs.read(), collect_rows(updated_df))
    assert_rows_equal(
        updated_df.drop(*boundary_cols), collect_rows(original_df.drop(*boundary_cols))
    )
    reasons_df = (
        store.table("refused_boundary_requests").read().select("reason").distinct()
    )
    assert_rows_equal(reasons_df, [("malformed_boundary",), ("unknown_job",)])


def test_enqueue_assigns_unique_ids_and_records_rejections(spark, awkward_dir):
    store = create_seeded_store(spark, awkward_dir, "test", "crawl_jobs", "crawl_tasks")
    old_ids = collect_rows(store.tasks.read().select("task_id"))
    new_ids = collect_rows(
        requests.enqueue(store, read_table(spark, awkward_dir, "job_requests")).select(
            "task_id"
        )
    )
    assert new_ids and len({*old_ids, *new_ids}) == len(old_ids) + len(new_ids)
    reasons_df = (
        store.table("refused_enqueue_requests").read().select("reason").distinct()
    )
    assert_rows_equal(
        reasons_df, [("no_deadline",), ("unknown_job",), ("task_running",)]
    )


def test_delete_threads_can_be_retried_after_partial_failure(spark, store, monkeypatch):
    register(store, job("title"))
    register_threads(store, job("title"), [None, (5,), None])
    store.log.append(
        create_df(spark, [(1, 1), (2, 1), (3, 1)], "job_id long, iteration_num long")
    )
    store.tasks.append(
        create_df(spark, [(1, 1, NOON, NOON), (2, 3, NOON, NOON)], TASKS_SCHEMA)
    )
    requests_df = requests.request(spark, "delete_threads", "title")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.log, "delete", lambda keys: 1 / 0)
        requests.delete_threads(store, requests_df)
    requests.delete_threads(store, requests_df)
    for table in (store.jobs, store.log, store.tasks):
        assert_rows_equal(table.read().select(*table.key), [(1,)])


def test_load_log_is_idempotent_and_preserves_rows(spark, store, awkward_dir):
    log_df = read_table(spark, awkward_dir, "crawl_iterations")
    jobs_df = read_table(spark, awkward_dir, "crawl_jobs")
    rejected_table = store.table("rejected")
    for _ in range(2):
        load_log(log_df, jobs_df, store.log, rejected_table, load_name="march")
    assert_rows_equal(
        store.log.read().drop("key_count").union(rejected_table.read().drop("verdict")),
        collect_rows(log_df),
    )


def test_cli_job_lifecycle_from_registration_to_deletion(
    spark, store, monkeypatch, capsys
):
    target = store.table("target", key=["id"])

    def make_crawler(crawl_store):
        return Crawler(
            crawl_store,
            {"app.copy": make_insert_handler(target)},
            {"app.numbers": spark.range(30)},
        )

    def run_cli(command: str) -> int:
        return cli.main([*command.split(), "--store", store.root], spark)

    monkeypatch.setitem(sys.modules, "shop", SimpleNamespace(crawler=make_crawler))
    settings = "--source app.numbers --ordinals id --handler app.copy --chunk-size 4"
    assert (
        run_cli(f"register copy {settings} --start [-1] --end [19] --split 2")
        == cli.DONE
    )
    assert run_cli("run copy --threads --app shop --minutes -1") == cli.UNFINISHED
    assert run_cli("enqueue copy --minutes 60") == cli.FAILED
    assert (
        run_cli("enqueue copy --threads --minutes 60")
        == run_cli("run-tasks --app shop")
        == cli.DONE
    )
    assert_rows_equal(target.read().select("id"), zip(range(20)))

    assert run_cli("show --where approx_pct_progress=100") == cli.DONE
    assert capsys.readouterr().out.count("copy --- thread #") == 2
    assert run_cli("reset copy --threads") == run_cli("compact") == cli.DONE
    assert store.log.read().isEmpty() and store.log.path in capsys.readouterr().out
    assert run_cli("delete-threads copy") == cli.DONE and store.jobs.read().isEmpty()


def test_cli_runs_builtin_job(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        cli.main(
            ["job", "splits.split_balance", "--data", sample_dir, "--out", output_path],
            spark,
        )
        == cli.DONE
    )
    assert spark.read.parquet(output_path).count() == 8


def test_job_failure_does_not_affect_jobs_sharing_its_handler(spark, store):
    def fail_on_id_13(wave):
        if not wave.keys.filter("id = 13").isEmpty():
            raise OSError("cannot handle 13")

    register(
        store, *[job(str(low), start=(low - 1,), end=(low + 9,)) for low in (0, 10, 20)]
    )
    store.tasks.append(
        create_df(
            spark,
            [(i, i, NOON, NOON + timedelta(hours=1)) for i in (1, 2, 3)],
            TASKS_SCHEMA,
        )
    )
    crawler = Crawler(
        store,
        {"app.copy": fail_on_id_13},
        {"app.numbers": spark.range(30)},
        clock=ManualClock(NOON),
    )
    outcomes_df = run_due_tasks(
        store, get_runnable_workloads(crawler), crawler.runner
    ).drop("crawler_job_id")
    assert_rows_equal(
        outcomes_df, [(1, "done", 10, 3), (2, "failed", 0, 0), (3, "done", 10, 3)]
    )
    assert store.log.read().count() == 3 + 6


def test_job_set_scans_only_key_ranges_of_due_jobs(spark, store, tmp_path):
    source = create_pushdown_test_df(spark, tmp_path / "numbers.parquet", 200, 400)
    register(
        store,
        job("short", start=(250,), end=(260,)),
        job("also", start=(390,), end=(393,)),
        job("whole"),
    )
    jobs = JobSet.on(source, "app.numbers", ["id"], store.jobs.read(), store.log.read())
    runner = WaveRunner(store.log)

    def create_due_df(*job_ids):
        return create_df(spark, zip(job_ids), "job_id long, deadline_ts timestamp")

    assert jobs.run(runner, pytest.fail, create_due_df()) == RunReport(finished=True)
    assert jobs.run(
        runner, lambda wave: wave.rows().count(), create_due_df(1, 2)
    ) == RunReport(13, 4, finished=True)
    with pytest.raises(StaleRunError):
        jobs.run(runner, pytest.fail, create_due_df(1))


def test_cli_compacts_and_publishes_target_table(spark, store, tmp_path, capsys):
    target = store.table("target", key=["id"])
    target.append(spark.range(20))
    target.delete(spark.range(10))
    assert (
        cli.main(
            ["compact", "--table", "target", "--key", "id", "--store", store.root],
            spark,
        )
        == cli.DONE
    )
    assert len(capsys.readouterr().out.split()) == 2 and len(target.changes()) == 1
    cli.main(
        [
            "publish",
            "target",
            "--name",
            "numbers",
            "--out",
            str(tmp_path / "out"),
            "--store",
            store.root,
        ],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(capsys.readouterr().out.strip()), zip(range(10, 20))
    )
    assert spark.table("numbers").count() == 10


@pytest.mark.parametrize(
    ("keys_per_partition", "wave_sizes"), [(64, [128]), (32, [36, 8, 64, 20])]
)
def test_uneven_jobs_run_in_single_wave_when_within_size_limit(
    spark, store, monkeypatch, keys_per_partition, wave_sizes
):
    monkeypatch.setattr(waves, "_WAVE_KEYS_PER_PARTITION", keys_per_partition)
    register(
        store,
        job("long"),
        *[job(f"short {i}", start=(i,), end=(i + 4,)) for i in range(7)],
    )
    jobs = JobSet.on(
        spark.range(100), "app.numbers", ["id"], store.jobs.read(), store.log.read()
    )
    actual_sizes = []
    assert jobs.run(
        WaveRunner(store.log), lambda wave: actual_sizes.append(wave.key_count)
    ) == RunReport(128, 32, True)
    assert actual_sizes == wave_sizes


@pytest.mark.parametrize(
    "limits",
    [
        [
            (None, 5),
            (3, 9),
            (9, 12),
            (20, 60),
            (25, 30),
            (40, 45),
            (70, None),
            (80, 85),
        ],
        [(None, None), (10, 20), (50, 60)],
        [(10, 20), (21, 22), (90, 30)],
    ],
)
def test_pending_keys_handles_nested_adjacent_and_unbounded_ranges(
    spark, store, limits
):
    bounds = [
        [None if value is None else (value,) for value in pair] for pair in limits
    ]
    register(
        store,
        *[
            job(f"range {i}", start=start, end=end)
            for i, (start, end) in enumerate(bounds)
        ],
    )
    jobs = JobSet.on(
        spark.range(100), "app.numbers", ["id"], store.jobs.read(), store.log.read()
    )
    key_ranges = [range((start or -1) + 1, (end or 99) + 1) for start, end in limits]
    assert_rows_equal(
        jobs.pending_keys(),
        [(job_id, key) for job_id, keys in enumerate(key_ranges, 1) for key in keys],
    )
