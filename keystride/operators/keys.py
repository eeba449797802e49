"""Key deduplication, keyset pagination and source-to-target reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from keystride.functions.names import column, columns
from keystride.functions.numbers import ceil_div
from keystride.functions.tuples import (
    Operands,
    has_non_null_key,
    in_key_range,
    key_tuple,
)
from keystride.plans.buckets import sample_distinct
from keystride.plans.joins import lookup_join
from keystride.plans.ranking import RANK_COL, Ranking

# Sample one in this many keys to find an upper bound for a page.
_PAGE_SAMPLE_SIZE = 1000


def key_type(source: DataFrame, ordinals: Sequence[str]) -> StructType:
    """Return the schema of the ordinal columns."""
    return StructType([source.schema[name] for name in ordinals])


def non_null_keys(source: DataFrame, ordinals: Sequence[str]) -> DataFrame:
    """Return the key of every row with no null ordinal, including duplicates."""
    return source.filter(has_non_null_key(ordinals)).select(*columns(ordinals))


def distinct_keys(source: DataFrame, ordinals: Sequence[str]) -> DataFrame:
    """Return the distinct keys with no null ordinal. Keys are deduplicated map-side before the shuffle."""
    return non_null_keys(source, ordinals).distinct()


def next_page(
    source: DataFrame,
    ordinals: Sequence[str],
    size: int,
    after: Operands | None = None,
    end: Operands | None = None,
) -> DataFrame:
    """Return the first ``size`` distinct keys in the range ``(after, end]``.

    ``page_pos`` is 1-based, and ``is_last`` marks the cursor key for the next page. The range filter is
    pushed down to the scan. The first ``size`` keys of a sparse sample give an upper bound for the page,
    so the rest of the range is never shuffled. To iterate over a whole table, use a crawl, which avoids
    rereading the source for every page.
    """
    keys = non_null_keys(source.filter(in_key_range(ordinals, after, end)), ordinals)
    key = key_tuple(ordinals)
    sampled = (
        sample_distinct(keys, ordinals, _PAGE_SAMPLE_SIZE)
        .orderBy(*columns(ordinals))
        .limit(size)
    )
    upper_bound = sampled.agg(when(count("*") == size, F.max(key))).scalar()
    page = (
        keys.filter(coalesce(key <= upper_bound, lit(True)))
        .distinct()
        .orderBy(*columns(ordinals))
        .limit(size)
    )
    page = page.agg(sort_array(collect_list(key_tuple(ordinals))).alias("keys"))
    numbered = page.select(
        F.size("keys").alias("key_count"), posexplode("keys").alias("at", "key")
    )
    position = col("at") + 1
    return numbered.select(
        position.alias("page_pos"),
        "key.*",
        (position == col("key_count")).alias("is_last"),
    )


def chunk_bounds(
    source: DataFrame, ordinals: Sequence[str], chunk_size: int
) -> DataFrame:
    """Return each chunk's ``first`` and ``last`` key, key count and row count without running the crawl."""
    rows_per_key = (
        non_null_keys(source, ordinals)
        .groupBy(*columns(ordinals))
        .agg(count("*").alias("_rows"))
    )
    return _aggregate_by_chunk(
        rows_per_key, ordinals, chunk_size, F.sum("_rows").alias("row_count")
    )


def drift_by_chunk(
    expected: DataFrame, target: DataFrame, ordinals: Sequence[str], chunk_size: int
) -> DataFrame:
    """Compare ``target`` with ``expected`` per chunk of their combined keys. Both must have one row per key.

    A key is ``missing`` if absent from the target, ``orphaned`` if only in the target, or ``stale`` if any non-key
    column of ``expected`` differs. A chunk's ``first`` and ``last`` keys bound the crawl that would repair it.
    """
    values = key_tuple([name for name in expected.columns if name not in ordinals])
    expected_rows = expected.filter(has_non_null_key(ordinals)).select(
        *columns(ordinals), values.alias("_wanted")
    )
    target_rows = target.filter(has_non_null_key(ordinals)).select(
        *columns(ordinals), values.alias("_stored")
    )
    drift_flags = {
        "missing": col("_stored").isNull(),
        "stale": col("_wanted") != col("_stored"),
        "orphaned": col("_wanted").isNull(),
    }
    diff = (
        expected_rows.join(target_rows, list(ordinals), "full")
        .withColumns(drift_flags)
        .drop("_wanted", "_stored")
    )
    return _aggregate_by_chunk(
        diff,
        ordinals,
        chunk_size,
        *[count_if(flag).alias(f"{flag}_keys") for flag in drift_flags],
    )


def _aggregate_by_chunk(
    keys: DataFrame, ordinals: Sequence[str], chunk_size: int, *agg_exprs: Column
) -> DataFrame:
    """Split a table with one row per key into chunks and aggregate by the 1-based ``chunk_num``."""
    # Aggregate each column separately, since aggregating structs would require a sort.
    bounds = [
        struct(
            *[agg_func(column(name), RANK_COL).alias(name) for name in ordinals]
        ).alias(bound_name)
        for bound_name, agg_func in (("first", min_by), ("last", max_by))
    ]
    chunks = (
        Ranking(keys, ordinals)
        .rows()
        .groupBy(ceil_div(col(RANK_COL), chunk_size).alias("chunk_num"))
    )
    return chunks.agg(*bounds, count("*").alias("key_count"), *agg_exprs)


def find_missing_rows(
    source: DataFrame, target: DataFrame, ordinals: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target. Rows with a null ordinal are always included."""
    return lookup_join(source, distinct_keys(target, ordinals), ordinals, "left_anti")


def get_latest_rows(
    source: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from the row with the greatest ``order_by`` per key, skipping keys containing nulls."""
    latest = max_by(key_tuple(value_cols), key_tuple(order_by)).alias("_newest")
    return (
        source.filter(has_non_null_key(key))
        .groupBy(*columns(key))
        .agg(latest)
        .select(*columns(key), "_newest.*")
    )
