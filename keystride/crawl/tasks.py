"""Processing of the background task queue.

This module does not wait or poll for tasks. Call ``run_due_tasks`` from your Spark job scheduler.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nullif,
    percentile_approx,
    when,
)

from keystride.crawl.crawler import Crawler
from keystride.crawl.job_set import JobSet
from keystride.crawl.jobs import qualify_name
from keystride.crawl.store import CrawlStore
from keystride.crawl.waves import Handler, WaveRunner
from keystride.functions import tuple_text
from keystride.plans.joins import lookup_join
from keystride.sources.tables import create_literal_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workload:
    """A type of job that a worker can run, identified by its source and ordinal columns.

    If ``handler_name`` is set, only jobs registered with that handler match.
    """

    source: DataFrame
    source_name: str
    ordinals: Sequence[str]
    handler: Handler
    handler_name: str | None = None

    def jobs_among(self, jobs: DataFrame, log: DataFrame) -> JobSet:
        """Build a ``JobSet`` from ``jobs`` in which only those matching this workload are runnable."""
        if self.handler_name is not None:
            schema, _, name = self.handler_name.rpartition(".")
            jobs = jobs.filter(
                (col("sproc_schema") == schema) & (col("sproc_name") == name)
            )
        return JobSet.on(self.source, self.source_name, self.ordinals, jobs, log)


def is_due(now: datetime) -> Column:
    """Return a predicate for unstarted tasks that have reached their scheduled time but not their deadline."""
    return (
        col("started_ts").isNull()
        & (col("wait_until_ts") <= lit(now))
        & (col("deadline_ts") > lit(now))
    )


def is_running() -> Column:
    """Return a predicate for tasks that have started but have no recorded end time."""
    return col("started_ts").isNotNull() & col("ended_ts").isNull()


def get_runnable_workloads(crawler: Crawler) -> list[Workload]:
    """Return one workload per type of queued job whose handler and source the crawler can resolve."""
    store = crawler.store
    queued_job_ids = store.tasks.read(col("started_ts").isNull()).select(
        col("crawler_job_id").alias("job_id")
    )
    has_known_handler = concat_ws(
        ".", nullif("sproc_schema", lit("")), "sproc_name"
    ).isin(list(crawler.handlers))
    jobs = store.jobs.read(has_known_handler).join(queued_job_ids.distinct(), "job_id")
    ordinals = tuple_text.parse_strings(col("ordinal_columns")).alias("ordinals")
    job_types = jobs.select(
        "workset_schema", "workset_table", "sproc_schema", "sproc_name", ordinals
    ).distinct()
    workloads = []
    for job_type in job_types.filter(col("ordinals").isNotNull()).toLocalIterator():
        source_name = qualify_name(job_type.workset_schema, job_type.workset_table)
        handler_name = qualify_name(job_type.sproc_schema, job_type.sproc_name)
        try:
            source, handler = crawler.source(source_name), crawler.handler(handler_name)
        except (LookupError, ValueError, AnalysisException) as error:
            logger.warning("some tasks cannot run: %s", error)
        else:
            workloads.append(
                Workload(source, source_name, job_type.ordinals, handler, handler_name)
            )
    return workloads


def run_due_tasks(
    store: CrawlStore,
    workloads: Sequence[Workload],
    runner: WaveRunner,
    throttle: bool = True,
) -> DataFrame:
    """Claim the due tasks, crawl their jobs with one plan per workload, and record each task's outcome.

    A task fails if no workload can run its job or the handler fails on its keys; other tasks continue.
    Returns one row per due task: ``task_id``, ``crawler_job_id``, ``outcome`` ('done', 'failed' or
    'no_job') and the ``key_count`` and ``chunk_count`` that its job logged in this run.
    """
    start_time = runner.clock.now()
    tasks = store.tasks.read().withColumns(
        {"_due": is_due(start_time), "job_id": col("crawler_job_id")}
    )
    claimed_tasks = _update_due_tasks(
        tasks,
        started_ts=lit(start_time),
        process_id=lit(runner.worker),
        ended_ts=lit(None),
    )
    store.tasks.replace(claimed_tasks)

    deadlines = (
        tasks.filter("_due")
        .groupBy("job_id")
        .agg(F.max("deadline_ts").alias("deadline_ts"))
    )
    attempts = _run_workloads(store, workloads, runner, deadlines, throttle)

    task_results = lookup_join(claimed_tasks, attempts, ["job_id"], "left")
    outcome = (
        when(col("job_id").isNull(), "no_job")
        .when(col("succeeded"), "done")
        .otherwise("failed")
    )
    error_flag = when(outcome == "failed", lit(1).cast("short"))
    store.tasks.replace(
        _update_due_tasks(
            task_results, ended_ts=lit(runner.clock.now()), error_occurred=error_flag
        )
    )

    worker_chunks = store.log.read(
        (col("process_id") == runner.worker) & (col("key_count") > 0)
    )
    job_metrics = (
        lookup_join(worker_chunks, attempts, ["job_id"])
        .filter(coalesce(col("iteration_num") > col("last_iteration_num"), lit(True)))
        .groupBy("job_id")
        .agg(F.sum("key_count").alias("key_count"), count("*").alias("chunk_count"))
    )
    report_df = lookup_join(
        task_results.filter("_due"),
        job_metrics,
        ["job_id"],
        "left",
        like=tasks.filter("_due"),
    )
    return report_df.fillna(0, ["key_count", "chunk_count"]).select(
        "task_id",
        "crawler_job_id",
        outcome.alias("outcome"),
        "key_count",
        "chunk_count",
    )


def _run_workloads(
    store: CrawlStore,
    workloads: Sequence[Workload],
    runner: WaveRunner,
    deadlines: DataFrame,
    throttle: bool,
) -> DataFrame:
    """Run each job under its first matching workload; return its pre-run iteration and whether it ``succeeded``."""
    due_jobs = store.jobs.read().join(deadlines, "job_id", "left_semi")
    attempts = create_literal_df(
        store.spark, [], "job_id bigint, last_iteration_num bigint, succeeded boolean"
    )
    for workload in workloads:
        remaining_jobs = due_jobs.join(attempts, "job_id", "left_anti")
        try:
            job_set = workload.jobs_among(remaining_jobs, store.log.read())
        except (LookupError, ValueError) as error:
            logger.warning(
                "no task on %s by %s can run: %s",
                workload.source_name,
                list(workload.ordinals),
                error,
            )
            continue
        failed_ids = _run_with_failure_isolation(
            workload, job_set, remaining_jobs, runner, deadlines, throttle
        )
        succeeded = (~col("job_id").isin(failed_ids)).alias("succeeded")
        attempts = attempts.unionByName(
            job_set.runnable().select("job_id", "last_iteration_num", succeeded)
        )
    return attempts


def _run_with_failure_isolation(
    workload: Workload,
    job_set: JobSet,
    registered_jobs: DataFrame,
    runner: WaveRunner,
    deadlines: DataFrame,
    throttle: bool,
) -> list[int]:
    """Run the jobs together and return the IDs of those that fail.

    A wave contains keys from many jobs, so an error cannot be attributed to one of them. On failure, the
    jobs are bisected recursively, each half resuming from the persisted log, until the failing jobs are isolated.
    """
    try:
        job_set.run(runner, workload.handler, deadlines, throttle)
        return []
    except Exception:
        job_ids = job_set.runnable().select("job_id")
        min_id, median_id, max_id = job_ids.agg(
            F.min("job_id"), percentile_approx("job_id", 0.5), F.max("job_id")
        ).first()
        if min_id == max_id:
            logger.exception("job %s on %s failed", min_id, workload.source_name)
            return [min_id]
    in_lower_half = col("job_id") <= min(median_id, max_id - 1)
    failed_ids = []
    for half in (job_ids.filter(in_lower_half), job_ids.filter(~in_lower_half)):
        retry_jobs = workload.jobs_among(
            registered_jobs.join(half, "job_id", "left_semi"), runner.log.read()
        )
        failed_ids += _run_with_failure_isolation(
            workload, retry_jobs, registered_jobs, runner, deadlines, throttle
        )
    return failed_ids


def _update_due_tasks(tasks: DataFrame, **updates: Column) -> DataFrame:
    return tasks.withColumns(
        {
            name: when(col("_due"), value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
