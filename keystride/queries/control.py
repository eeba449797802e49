"""Jobs that validate and update copies of the job registry, iteration log and task queue."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from keystride.crawl import requests
from keystride.crawl.pruning import prune_log
from keystride.crawl.split_requests import register_splits
from keystride.functions import tuple_text
from keystride.monitor import log_audits, registry_audits
from keystride.queries.shared import create_seeded_store, create_store
from keystride.sources.scratch import materialize
from keystride.sources.stored import quarantine
from keystride.sources.tables import read_table

PRUNE_BEFORE = datetime(2025, 3, 15, tzinfo=UTC)


def register_thread_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register thread jobs that evenly divide each range in split_requests; return the new jobs."""
    store = create_seeded_store(spark, data_dir, "split-requests", "crawl_jobs")
    new_jobs_df = register_splits(store, read_table(spark, data_dir, "split_requests"))
    return (
        store.jobs.read()
        .join(new_jobs_df, "job_id")
        .select(
            "job_name",
            "request_id",
            "thread_num",
            "chunk_min",
            tuple_text.parse_integers(col("boundary_start_tuple")).alias("start_tuple"),
            tuple_text.parse_integers(col("boundary_end_tuple")).alias("end_tuple"),
            "job_id",
        )
    )


def update_job_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge boundary changes into the registry; return every job with the request, if any, that set its boundaries."""
    store = create_seeded_store(spark, data_dir, "set-boundaries", "crawl_jobs")
    updated_df = requests.set_boundaries(
        store, read_table(spark, data_dir, "job_requests")
    )
    jobs_df = store.jobs.read().join(updated_df, "job_id", "left")
    return jobs_df.select(
        "job_id", "job_name", "boundary_start_tuple", "boundary_end_tuple", "request_id"
    )


def enqueue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the requested runs, replacing idle tasks but never running ones; return the updated queue."""
    store = create_seeded_store(spark, data_dir, "enqueue", "crawl_jobs", "crawl_tasks")
    new_tasks_df = requests.enqueue(store, read_table(spark, data_dir, "job_requests"))
    return (
        store.tasks.read()
        .join(new_tasks_df, "task_id", "left")
        .select(
            when(col("request_id").isNull(), col("task_id")).alias("kept_task_id"),
            "request_id",
            "crawler_job_id",
            "created_ts",
            "wait_until_ts",
            "deadline_ts",
            "started_ts",
            "ended_ts",
        )
    )


def reset_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the logs of the jobs and titles targeted by reset requests; return the remaining log rows."""
    store = create_seeded_store(
        spark, data_dir, "reset", "crawl_jobs", "crawl_iterations"
    )
    requests.reset_logs(store, read_table(spark, data_dir, "job_requests"))
    return store.log.read().drop("started_ts", "fetched_ts", "key_count")


def delete_thread_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested titles' thread jobs, logs and tasks; return remaining log and task counts per job ID."""
    store = create_seeded_store(
        spark, data_dir, "delete", "crawl_jobs", "crawl_iterations", "crawl_tasks"
    )
    requests.delete_threads(store, read_table(spark, data_dir, "job_requests"))
    log_counts_df = store.log.read().groupBy("job_id").agg(count("*").alias("log_rows"))
    tasks_df = store.tasks.read(col("crawler_job_id").isNotNull())
    task_counts_df = tasks_df.groupBy(col("crawler_job_id").alias("job_id")).agg(
        count("*").alias("task_rows")
    )
    jobs_df = store.jobs.read().select("job_id", "job_name")
    return (
        jobs_df.join(log_counts_df, "job_id", "full")
        .join(task_counts_df, "job_id", "full")
        .fillna(0)
    )


def validate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate job registrations against the catalog, store the valid ones and quarantine the rest."""
    store = create_store(spark, "validate")
    jobs_df = read_table(spark, data_dir, "crawl_jobs")
    catalog_df = read_table(spark, data_dir, "catalog_columns")
    validated_df = materialize(
        registry_audits.validate_registrations(jobs_df, catalog_df)
    )
    is_valid = col("verdict") == "ok"
    quarantine_table = store.table("rejected_jobs")
    store.jobs.append(validated_df.filter(is_valid))
    quarantine(
        validated_df.filter(~is_valid), quarantine_table, "registrations are not valid"
    )
    return _union_validation_results(
        store.jobs.read(), quarantine_table.read(), "job_id", "job_name"
    )


def load_iteration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from crawl_iterations and quarantine the rest; return each row's validation result."""
    store = create_store(spark, "load-log")
    log_df = read_table(spark, data_dir, "crawl_iterations")
    jobs_df = read_table(spark, data_dir, "crawl_jobs")
    quarantine_table = store.table("rejected_log_rows")
    log_audits.load_log(
        log_df, jobs_df, store.log, quarantine_table, load_name="crawl_iterations"
    )
    return _union_validation_results(
        store.log.read(), quarantine_table.read(), "job_id", "iteration_num"
    )


def prune_iteration_log(
    spark: SparkSession, data_dir: str, cutoff: datetime = PRUNE_BEFORE
) -> DataFrame:
    """Purge rows older than ``cutoff`` from a copy of the log, except those jobs still need; return the rest."""
    store = create_seeded_store(spark, data_dir, "prune", "crawl_iterations")
    prune_log(store.log, cutoff)
    return store.log.read().drop("key_count")


def _union_validation_results(
    valid_df: DataFrame, rejected_df: DataFrame, *cols: str
) -> DataFrame:
    return valid_df.select(*cols, lit("ok").alias("verdict")).unionByName(
        rejected_df.select(*cols, "verdict")
    )
