"""Persistent state tables that let a crawler resume after it stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from keystride.sources.stored import StoredTable
from keystride.sources.tables import SCHEMAS

# Rows imported from another log have no key_count.
LOG_SCHEMA = SCHEMAS["crawl_iterations"] + ", key_count bigint"


class CrawlStore:
    """A job registry, an iteration log and a task queue under a shared root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.jobs = self.table("jobs", SCHEMAS["crawl_jobs"], ["job_id"])
        self.log = self.table("log", LOG_SCHEMA, ["job_id"])
        self.tasks = self.table("tasks", SCHEMAS["crawl_tasks"], ["crawler_job_id"])

    def table(
        self, name: str, schema: str | None = None, key: Sequence[str] = ()
    ) -> StoredTable:
        """Return a table under the store's root directory, such as a target or quarantine table."""
        return StoredTable(self.spark, f"{self.root}/{name}", schema, key)


def get_max_id(table: StoredTable, id_col: str) -> int:
    """Return the maximum of ``id_col``, floored at 0. Returns 0 if the table is missing or empty."""
    return (
        max(table.read().agg(F.max(id_col)).first()[0] or 0, 0) if table.exists() else 0
    )


def get_latest_iterations(log: DataFrame) -> DataFrame:
    """Return each job's latest ``iteration_num`` and its ``chunk_last_tuple``, pre-aggregating before the shuffle."""
    return log.groupBy("job_id").agg(
        F.max("iteration_num").alias("iteration_num"),
        max_by("chunk_last_tuple", "iteration_num").alias("chunk_last_tuple"),
    )
