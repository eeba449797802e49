"""Compare each built-in job with its reference SQL statement, where one exists."""

import importlib
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from keystride.queries import control, control_sql, crawls, crawls_sql
from keystride.sources.tables import read_table
from tests.support import (
    PRODUCTION_CONF,
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_query_plan,
    override_conf,
)

AREAS = [
    "keys",
    "splits",
    "arrays",
    "running",
    "monitoring",
    "control",
    "job_sets",
    "crawls",
    "streams",
]


def get_sql_test_cases() -> list:
    cases = []
    for area in AREAS:
        statements = vars(importlib.import_module(f"keystride.queries.{area}_sql"))
        for name, job in vars(
            importlib.import_module(f"keystride.queries.{area}")
        ).items():
            if (
                getattr(job, "__module__", "") == f"keystride.queries.{area}"
                and name.upper() in statements
            ):
                cases.append(pytest.param(job, statements[name.upper()], id=name))
    return cases


@pytest.fixture(
    scope="module",
    params=[("sample_dir", PRODUCTION_CONF), ("awkward_dir", NO_BROADCAST_CONF)],
    ids=["sample_tables", "awkward_tables_without_broadcasts"],
)
def comparisons(request, spark) -> dict[Callable, Future]:
    """Return a future for each selected case. Cases run concurrently because a job on tiny tables uses only one core."""
    dir_fixture_name, session_conf = request.param
    data_dir = request.getfixturevalue(dir_fixture_name)

    def validate_job(job: Callable, statement: str) -> None:
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, statement, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_query_plan(result_df, "simple"),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    sql_by_job = {
        case["job"]: case["statement"]
        for case in cases
        if case["comparisons"] == request.param
    }
    with override_conf(spark, session_conf), ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(validate_job, job, statement)
            for job, statement in sql_by_job.items()
        }


@pytest.mark.parametrize(("job", "statement"), get_sql_test_cases())
def test_job_matches_sql_without_cross_joins_or_python_udfs(
    comparisons, job, statement
):
    comparisons[job].result()


def test_crawl_resumed_after_deadline_matches_uninterrupted_crawl(spark, data_dir):
    log_df = crawls.crawl_deadline_resume(spark, data_dir)
    assert_matches_sql(
        log_df.drop("run_num"), crawls_sql.UNINTERRUPTED_CRAWL_LOG, data_dir
    )
    run_nums = [row.run_num for row in log_df.orderBy("iteration_num").collect()]
    assert run_nums == sorted(run_nums) and set(run_nums) == {2, 3}


def test_split_requests_register_thread_jobs_with_unique_ids(spark, data_dir):
    threads_df = control.register_thread_jobs(spark, data_dir)
    assert_matches_sql(
        threads_df.drop("job_id"), control_sql.THREADS_OF_SPLIT_REQUESTS, data_dir
    )
    job_ids_df = threads_df.select("job_id").union(
        read_table(spark, data_dir, "crawl_jobs").select("job_id")
    )
    assert job_ids_df.groupBy("job_id").count().filter(col("count") > 1).isEmpty()


def test_rejected_second_start_does_not_affect_crawl_log(spark, data_dir):
    log_df = crawls.crawl_double_start(spark, data_dir).withColumnRenamed(
        "target_rows", "key_count"
    )
    assert_matches_sql(
        log_df.drop("run_num"), crawls_sql.UNINTERRUPTED_CRAWL_LOG, data_dir
    )
    run_nums = [row.run_num for row in log_df.orderBy("iteration_num").collect()]
    assert run_nums == sorted(run_nums) and set(run_nums) == {1, 3}
