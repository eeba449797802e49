"""Cheap estimates for planning a crawl. None of them shuffles the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from keystride.functions.names import column, columns
from keystride.functions.numbers import ceil_div
from keystride.functions.tuples import has_non_null_key, key_tuple
from keystride.operators.keys import non_null_keys
from keystride.plans.buckets import sample_distinct

# At this sample size, a boundary is off by more than 1% of the keys in about 1 in 250,000 tables.
_BOUNDARY_SAMPLE_SIZE = 2**16
# 2^16 HyperLogLog registers give a standard error of about 0.4%.
_SKETCH_BITS = 16


def key_count(source: DataFrame, ordinals: Sequence[str]) -> int:
    """Estimate the number of distinct keys to within a few percent."""
    return (
        non_null_keys(source, ordinals)
        .agg(approx_count_distinct(xxhash64(*columns(ordinals))))
        .first()[0]
    )


def approx_split_boundaries(
    source: DataFrame, ordinals: Sequence[str], threads: int
) -> DataFrame:
    """Return existing keys, numbered by ``border_num``, that split the distinct keys about evenly over ``threads``."""
    sample = sample_distinct(
        non_null_keys(source, ordinals),
        ordinals,
        key_count(source, ordinals) // _BOUNDARY_SAMPLE_SIZE,
    )
    sorted_keys = sample.agg(
        sort_array(collect_list(key_tuple(ordinals))).alias("keys")
    )
    size = F.size("keys").cast("long")
    boundaries = transform(
        sequence(lit(1), lit(threads)),
        lambda split_num: get(
            "keys",
            greatest(F.round(split_num * size / threads).cast("int") - 1, lit(0)),
        ),
    )
    numbered = sorted_keys.filter(size > 0).select(
        posexplode(F.slice(boundaries, 1, threads - 1)).alias("at", "key")
    )
    return numbered.select((col("at") + 1).alias("border_num"), "key.*")


def estimate_work_size(
    source: DataFrame, candidate_keys: Sequence[Sequence[str]], chunk_size: int
) -> DataFrame:
    """Count non-null and null rows and estimate key and chunk counts for each candidate key, in one scan."""
    summaries = []
    for ordinals in candidate_keys:
        is_non_null = has_non_null_key(ordinals)
        sketch = hll_sketch_agg(
            when(is_non_null, xxhash64(*columns(ordinals))), _SKETCH_BITS
        )
        summaries.append(
            struct(
                lit(",".join(ordinals)).alias("ordinals"),
                count_if(is_non_null).alias("usable_rows"),
                count_if(~is_non_null).alias("null_rows"),
                hll_sketch_estimate(sketch).alias("approx_keys"),
            )
        )
    estimates = source.agg(array(*summaries).alias("sizes")).select(inline("sizes"))
    return estimates.withColumn(
        "approx_chunks", ceil_div(col("approx_keys"), chunk_size)
    )


def find_frequent_values(
    source: DataFrame, col_name: str, min_support: float
) -> DataFrame:
    """Return values found in at least a ``min_support`` fraction of non-null rows, with their ``row_count``.

    A frequent-items sketch yields a bounded set of candidates, and a second scan counts them exactly.
    """
    values = non_null_keys(source, [col_name]).select(column(col_name).alias("value"))
    candidates = values.freqItems(["value"], min_support / 2).first()[0]
    value_counts = values.groupBy(
        when(col("value").isin(candidates), col("value")).alias("value")
    ).agg(count("*").alias("row_count"))
    summary = value_counts.agg(
        F.sum("row_count").alias("total"), collect_list(struct("*")).alias("all")
    )
    return (
        summary.select("total", inline("all"))
        .filter(
            col("value").isNotNull() & (col("row_count") / col("total") >= min_support)
        )
        .select(col("value").alias(col_name), "row_count")
    )
