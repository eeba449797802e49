"""Bulk processing of operator requests against a crawl store.

Job names are matched exactly: case and whitespace are significant and there are no wildcards. Requests
are deduplicated by target name before they are applied to jobs. A title is matched to its threads
with an equi-join on the title prefixes of each job name.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from keystride.crawl.jobs import extract_title_prefixes
from keystride.crawl.store import CrawlStore, get_max_id
from keystride.crawl.tasks import is_running
from keystride.functions import json_values as J
from keystride.functions import tuple_text
from keystride.plans.joins import lookup_join
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.sources.scratch import materialize
from keystride.sources.stored import quarantine
from keystride.sources.tables import SCHEMAS, create_literal_df

_REQUEST_TARGET_KEYS = ["request_kind", "target_name"]
_BOUNDARY_COLS = ("boundary_start_tuple", "boundary_end_tuple")


def request(
    spark: SparkSession,
    kind: str,
    target_name: str,
    deadline: datetime | None = None,
    start: Sequence[Any] | None = None,
    end: Sequence[Any] | None = None,
) -> DataFrame:
    """Create a single-row ``job_requests`` DataFrame timestamped with the current time."""
    row = {
        "request_id": 1,
        "requested_ts": datetime.now(UTC),
        "request_kind": kind,
        "target_name": target_name,
        "deadline_ts": deadline and deadline.astimezone(UTC),
        "boundary_start_tuple": tuple_text.serialize(start),
        "boundary_end_tuple": tuple_text.serialize(end),
    }
    return create_literal_df(spark, [row], SCHEMAS["job_requests"])


def set_boundaries(store: CrawlStore, requests: DataFrame) -> DataFrame:
    """Overwrite both boundaries of each job from its latest valid 'set_boundaries' request. Logs are unchanged.

    Requests that are malformed or match no job are quarantined in ``refused_boundary_requests``. Returns
    ``job_id`` and the applied ``request_id`` for each updated job.
    """
    is_valid_start, is_valid_end = (
        col(name).isNull() | J.native_array_elements(col(name)).isNotNull()
        for name in _BOUNDARY_COLS
    )
    boundary_requests = requests.filter(col("request_kind") == "set_boundaries")
    jobs = store.jobs.read()
    job_lookup = jobs.select(col("job_name").alias("target_name"), "job_id")
    reason = when(~(is_valid_start & is_valid_end), "malformed_boundary").when(
        col("job_id").isNull(), "unknown_job"
    )
    validated_df = materialize(
        lookup_join(boundary_requests, job_lookup, ["target_name"], "left").withColumn(
            "reason", reason
        )
    )
    _quarantine_rejected(
        validated_df.drop("job_id"), store, "refused_boundary_requests"
    )

    latest_per_job = (
        validated_df.filter(col("reason").isNull())
        .groupBy("job_id")
        .agg(_latest_request("request_id", *_BOUNDARY_COLS))
    )
    latest = col("latest")
    boundaries = {
        name: when(latest.isNull(), col(name)).otherwise(latest[name])
        for name in _BOUNDARY_COLS
    }
    store.jobs.replace(
        jobs.join(latest_per_job, "job_id", "left").withColumns(boundaries)
    )
    return latest_per_job.select("job_id", "latest.request_id")


def reset_logs(store: CrawlStore, requests: DataFrame) -> None:
    """Apply 'reset_job' and 'reset_threads' requests. Jobs stay registered and restart from the beginning."""
    store.log.delete(
        _get_requested_job_ids(
            store, requests, job_kind="reset_job", title_kind="reset_threads"
        )
    )


def delete_threads(store: CrawlStore, requests: DataFrame) -> None:
    """Apply 'delete_threads' requests, deleting the thread jobs along with their logs and tasks.

    Job IDs are resolved from the registry, so it is updated last to make an interrupted run safe to retry.
    """
    jobs_to_delete = materialize(
        _get_requested_job_ids(
            store, requests, job_kind=None, title_kind="delete_threads"
        )
    )
    store.tasks.delete(jobs_to_delete.withColumnRenamed("job_id", "crawler_job_id"))
    store.log.delete(jobs_to_delete)
    store.jobs.delete(jobs_to_delete)


def enqueue(store: CrawlStore, requests: DataFrame) -> DataFrame:
    """Apply 'enqueue_job' and 'enqueue_threads' requests, updating the queue atomically.

    Each job's latest accepted request replaces its tasks with one new task. Requests that have no
    deadline, match a job with a running task or match no job are quarantined in
    ``refused_enqueue_requests``. Returns ``task_id`` and ``request_id`` for the new tasks.
    """
    tasks = store.tasks.read()
    enqueue_requests = requests.filter(
        col("request_kind").isin("enqueue_job", "enqueue_threads")
    )
    running_tasks = tasks.filter(is_running())
    running_jobs = running_tasks.select(
        col("crawler_job_id").alias("job_id"), lit(True).alias("busy")
    ).distinct()
    targets = _get_request_targets(
        store.jobs.read(), job_kind="enqueue_job", title_kind="enqueue_threads"
    )
    target_status = (
        targets.join(running_jobs, "job_id", "left")
        .groupBy(*_REQUEST_TARGET_KEYS)
        .agg((count("busy") > 0).alias("blocked"))
    )
    reason = (
        when(col("deadline_ts").isNull(), "no_deadline")
        .when(col("blocked").isNull(), "unknown_job")
        .when(col("blocked"), "task_running")
    )
    validated_df = materialize(
        lookup_join(enqueue_requests, target_status, _REQUEST_TARGET_KEYS, "left")
        .withColumn("reason", reason)
        .drop("blocked")
    )
    _quarantine_rejected(validated_df, store, "refused_enqueue_requests")

    latest = _latest_request("requested_ts", "request_id", "deadline_ts")
    accepted_df = (
        validated_df.filter(col("reason").isNull())
        .groupBy(*_REQUEST_TARGET_KEYS)
        .agg(latest)
        .select(*_REQUEST_TARGET_KEYS, "latest.*")
    )
    latest_per_job = Ranking(
        lookup_join(targets, accepted_df, _REQUEST_TARGET_KEYS)
        .groupBy("job_id")
        .agg(latest),
        ["job_id"],
    ).rows()
    new_tasks = latest_per_job.select(
        (col(RANK_COL) + get_max_id(store.tasks, "task_id")).alias("task_id"),
        col("job_id").alias("crawler_job_id"),
        col("latest.requested_ts").alias("created_ts"),
        col("latest.requested_ts").alias("wait_until_ts"),
        "latest.deadline_ts",
        "latest.request_id",
    )
    retained_tasks = lookup_join(
        tasks,
        latest_per_job.select(col("job_id").alias("crawler_job_id")),
        ["crawler_job_id"],
        "left_anti",
    )
    store.tasks.replace(retained_tasks.unionByName(new_tasks, allowMissingColumns=True))
    return new_tasks.select("task_id", "request_id")


def _get_request_targets(
    jobs: DataFrame, job_kind: str | None, title_kind: str
) -> DataFrame:
    """Return every (``request_kind``, ``target_name``) pair that matches each ``job_id``."""

    def make_target(kind: str, target_name: Column) -> Column:
        return struct(lit(kind).alias("request_kind"), target_name.alias("target_name"))

    job_name = col("job_name")
    title_targets = transform(
        extract_title_prefixes(job_name), lambda title: make_target(title_kind, title)
    )
    return jobs.select(
        "job_id",
        inline(
            array_append(title_targets, make_target(job_kind, job_name))
            if job_kind
            else title_targets
        ),
    )


def _get_requested_job_ids(
    store: CrawlStore, requests: DataFrame, job_kind: str | None, title_kind: str
) -> DataFrame:
    requested_targets = (
        requests.filter(col("request_kind").isin(job_kind, title_kind))
        .select(*_REQUEST_TARGET_KEYS)
        .distinct()
    )
    targets = _get_request_targets(store.jobs.read(), job_kind, title_kind)
    return lookup_join(
        targets, requested_targets, _REQUEST_TARGET_KEYS, "left_semi"
    ).select("job_id")


def _latest_request(*col_names: str) -> Column:
    return max_by(struct(*col_names), struct("requested_ts", "request_id")).alias(
        "latest"
    )


def _quarantine_rejected(
    validated_df: DataFrame, store: CrawlStore, table_name: str
) -> None:
    quarantine(
        validated_df.filter(col("reason").isNotNull()),
        store.table(table_name),
        "requests were refused",
    )
