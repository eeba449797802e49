"""Jobs that estimate the size of a work_items crawl and partition it across threads."""

from pyspark.sql import DataFrame, SparkSession

from keystride.operators import estimates, splits
from keystride.queries.shared import (
    CHUNK_SIZE,
    KEY,
    THREAD_CHUNK_SIZE,
    THREADS,
    key_columns,
)
from keystride.sources.tables import read_table

WORKER_SHARES = 64
HOT_KEY_FRACTION = 0.015
CANDIDATE_KEYS = (("ordinal1",), KEY, ("category", "event_ts"), ("item_id",))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load skew across eight threads for an equal-width split of the account range."""
    return splits.even_split_load(
        read_table(spark, data_dir, "work_items"), KEY, THREADS, THREAD_CHUNK_SIZE
    )


def balanced_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boundaries that distribute keys evenly across eight threads, regardless of account skew."""
    thread_ranges = splits.balanced_splits(
        read_table(spark, data_dir, "work_items"), KEY, THREADS
    )
    return thread_ranges.select("thread_num", *key_columns("start", "end"), "key_count")


def split_until_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect account ranges until each is small enough for one worker or covers a single account."""
    return splits.bisect_until_balanced(
        read_table(spark, data_dir, "work_items"), KEY, WORKER_SHARES
    )


def approx_balanced_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, in one scan, seven boundaries that distribute keys roughly evenly across eight threads."""
    return estimates.approx_split_boundaries(
        read_table(spark, data_dir, "work_items"), KEY, THREADS
    )


def approx_work_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a crawl's key and chunk counts for each candidate key."""
    return estimates.estimate_work_size(
        read_table(spark, data_dir, "work_items"), CANDIDATE_KEYS, CHUNK_SIZE
    )


def approx_hot_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with enough rows to skew an equal-width split and the progress estimate."""
    hot_keys = estimates.find_frequent_values(
        read_table(spark, data_dir, "work_items"), "ordinal1", HOT_KEY_FRACTION
    )
    return hot_keys.withColumnRenamed("row_count", "approx_rows")
