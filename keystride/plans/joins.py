"""A many-to-one join that salts hot keys to distribute them across all tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side is an aggregate. Salting works regardless of the plan shape.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from keystride.functions.names import column, columns
from keystride.plans.buckets import hash_is_in
from keystride.session import get_shuffle_partitions

_SALT_COL = "_salt"
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 8192
# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLED_ROWS = 10
# A key must exceed this row count to be considered hot, regardless of table size.
FREQUENT_KEY_ROWS = round(_MIN_SAMPLED_ROWS / _SAMPLE_FRACTION)
_BYTES_PER_ROW = 32

# Returns the hashes of the hot keys. Only called for shuffle joins.
HotKeyFinder = Callable[[], list[int]]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    sized_by: DataFrame | None = None,
    find_hot: HotKeyFinder | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to ``lookup``, which has few rows per key.

    Equivalent to ``rows.join(lookup, on, how)`` for inner, left, semi and anti joins. Unless the lookup
    is under Spark's broadcast threshold, hot keys are detected by sampling ``like`` (``rows`` by
    default), which scans its join keys. Pass ``find_hot`` if there is a cheaper way to identify them.

    Spark estimates a lookup's size from its files, so one with millions of keys can appear small. If
    ``sized_by`` (the keys the lookup is built from) is given, the lookup is broadcast only if their
    measured size is also under the threshold.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    can_broadcast = _will_be_broadcast(lookup)
    if (
        can_broadcast
        and sized_by is not None
        and estimate_broadcast_bytes(sized_by)
        > _broadcast_threshold(lookup.sparkSession)
    ):
        can_broadcast = False
        lookup = lookup.hint("merge")
    find_hot = find_hot or partial(hot_key_hashes, rows if like is None else like, on)
    hot_hashes = [] if can_broadcast else find_hot()
    if not hot_hashes:
        return rows.join(lookup, list(on), how)

    salt_count = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    # Salt by input partition ID: it distributes even identical rows and, unlike a random number,
    # is stable across task retries.
    salt = when(
        hash_is_in(columns(on), hot_hashes), spark_partition_id() % salt_count
    ).otherwise(0)
    lookup_key = [column(name).try_cast(rows.schema[name].dataType) for name in on]
    salt_values = sequence(
        lit(0), when(hash_is_in(lookup_key, hot_hashes), salt_count - 1).otherwise(0)
    )
    salted_lookup = lookup.withColumn(_SALT_COL, explode(salt_values))
    return (
        rows.withColumn(_SALT_COL, salt)
        .join(salted_lookup, [*on, _SALT_COL], how)
        .drop(_SALT_COL)
    )


def _will_be_broadcast(lookup: DataFrame) -> bool:
    threshold = _broadcast_threshold(lookup.sparkSession)
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_broadcast_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory broadcast size of ``rows`` in bytes. Triggers a full scan."""
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_ROW
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def no_hot_keys() -> list[int]:
    """Return an empty list. Use as the ``HotKeyFinder`` for data known to have no hot keys."""
    return []


def hot_key_hashes(rows: DataFrame, key: Sequence[str], passes: int = 1) -> list[int]:
    """Return the hashes of keys that would each fill more than half of an average shuffle partition.

    Shuffling in multiple ``passes``, each over a subset of the keys, reduces the average partition size.
    """
    counts = (
        rows.select(xxhash64(*columns(key)).alias("key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .agg(count("*").alias("row_count"))
        .orderBy(desc("row_count"), "key_hash")
        .limit(passes * _MAX_HOT_KEYS + 1)
        .collect()
    )
    if not counts:
        return []
    total, *top_keys = counts
    threshold = max(
        _MIN_SAMPLED_ROWS,
        total.row_count / (2 * passes * get_shuffle_partitions(rows.sparkSession)),
    )
    return [row.key_hash for row in top_keys if row.row_count > threshold]
