"""Temporary views for querying the sequences and a crawl store from Spark SQL."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from keystride.crawl.store import CrawlStore
from keystride.monitor.activity import task_status
from keystride.monitor.progress import progress_report, resume_points
from keystride.operators import sequences


def create_sequence_views(spark: SparkSession) -> None:
    """Create ``bool_sequence``, ``nibble_sequence``, ``tiny_sequence`` and ``small_sequence``."""
    for name, bits in sequences.STANDARD_BITS.items():
        sequences.sequence(spark, bits).createOrReplaceTempView(f"{name}_sequence")


def create_store_views(store: CrawlStore, as_of: datetime | None = None) -> list[str]:
    """Create views over the current snapshot of the store's tables and main reports, and return their names."""
    as_of = as_of or datetime.now(UTC)
    jobs = store.jobs.read()
    log = store.log.read()
    tasks = store.tasks.read()
    views = {
        "crawl_jobs": jobs,
        "crawl_iterations": log,
        "crawl_tasks": tasks,
        "crawl_progress": progress_report(jobs, log, as_of),
        "crawl_resume_points": resume_points(jobs, log),
        "crawl_task_status": task_status(tasks, jobs, log, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
