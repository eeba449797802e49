"""Constants and setup helpers shared by the built-in jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from keystride.crawl.store import CrawlStore
from keystride.functions.numbers import exact_product
from keystride.sources.scratch import generate_scratch_path
from keystride.sources.stored import StoredTable
from keystride.sources.tables import read_table

# Registry name of the work_items table, and its default key: account and entry number.
WORK_SOURCE = "app.work_items"
KEY = ("ordinal1", "ordinal2")

CHUNK_SIZE = 300
START, END = (10000, 200), (10100, 100)
THREADS = 8
THREAD_CHUNK_SIZE = 80

# Snapshot timestamp of the standard tables.
AS_OF = datetime(2025, 4, 1, tzinfo=UTC)


def create_store(spark: SparkSession, label: str) -> CrawlStore:
    """Create an empty store in a new shared scratch directory."""
    return CrawlStore(spark, generate_scratch_path(spark, label))


def create_seeded_store(
    spark: SparkSession, data_dir: str, label: str, *table_names: str
) -> CrawlStore:
    """Create a store seeded with the given tables: any of crawl_jobs, crawl_iterations and crawl_tasks."""
    store = create_store(spark, label)
    target_tables = {
        "crawl_jobs": store.jobs,
        "crawl_iterations": store.log,
        "crawl_tasks": store.tasks,
    }
    for name in table_names:
        target_tables[name].append(read_table(spark, data_dir, name))
    return store


def create_table(
    spark: SparkSession, label: str, schema: str | None = None, key: Sequence[str] = ()
) -> StoredTable:
    """Create an empty table in a new shared scratch directory."""
    return StoredTable(spark, generate_scratch_path(spark, label), schema, key)


def key_columns(*struct_cols: str, ordinals: Sequence[str] = KEY) -> list[Column]:
    """Flatten key structs into columns, e.g. ``last`` into ``last_ordinal1`` and ``last_ordinal2``."""
    return [
        col(struct)[name].alias(f"{struct}_{name}")
        for struct in struct_cols
        for name in ordinals
    ]


def with_product(keys: DataFrame) -> DataFrame:
    """Add the exact product of each key's two ordinals, as a sample transformation."""
    return keys.withColumn("product", exact_product(col("ordinal1"), col("ordinal2")))
