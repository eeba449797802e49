"""Strategies for partitioning a key range across threads, and the resulting load per thread."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
)

from keystride.functions.names import column, columns
from keystride.functions.numbers import ceil_div, div, whole
from keystride.functions.tuples import key_tuple, tuple_gt
from keystride.operators.keys import distinct_keys, non_null_keys
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.sources.scratch import materialize

# Bisection levels per pass over the data. Higher values mean fewer passes but more candidate ranges per pass.
_HALVINGS_PER_PASS = 10


@dataclass(frozen=True)
class EvenSplit:
    """Splits the first ordinal's range, ``low`` to ``high``, into ``threads`` equal-width ranges.

    ``rest`` supplies the remaining ordinals of every boundary. Full tuples are compared, so one value of
    the first ordinal can span two threads, and the last boundary may exceed ``high``.
    """

    low: int
    high: int
    threads: int
    rest: Sequence[int] = ()

    def __post_init__(self) -> None:
        if self.threads < 1 or self.low >= self.high:
            raise ValueError(
                f"cannot split the range {self.low} to {self.high} over {self.threads} threads"
            )

    @classmethod
    def covering(
        cls, source: DataFrame, ordinals: Sequence[str], threads: int
    ) -> "EvenSplit":
        """Create a split that covers every key in the source."""
        first_ordinal = column(ordinals[0])
        min_value, max_value = (
            non_null_keys(source, ordinals)
            .agg(F.min(first_ordinal), F.max(first_ordinal))
            .first()
        )
        return cls(
            (min_value or 0) - 1,
            (max_value or 0) + 1,
            threads,
            (0,) * (len(ordinals) - 1),
        )

    def borders(self) -> list[tuple[int, ...]]:
        """Return the split boundaries. Thread i owns the keys in (boundary i, boundary i + 1]."""
        width = -(-(self.high - self.low) // self.threads)
        return [
            (self.low + thread * width, *self.rest)
            for thread in range(self.threads + 1)
        ]


def even_split_load(
    source: DataFrame, ordinals: Sequence[str], threads: int, chunk_size: int
) -> DataFrame:
    """Count keys, rows and chunks per thread for an equal-width split. A ``load_ratio`` of 1 is the average load."""
    inner_bounds = EvenSplit.covering(source, ordinals, threads).borders()[1:-1]
    exceeds_bound = [
        tuple_gt(columns(ordinals), [whole(v) for v in bound]).cast("int")
        for bound in inner_bounds
    ]
    rows_per_key = (
        non_null_keys(source, ordinals)
        .groupBy(*columns(ordinals))
        .agg(count("*").alias("_rows"))
    )
    loads = rows_per_key.groupBy(
        reduce(add, exceeds_bound, lit(0)).alias("thread_num")
    ).agg(struct(count("*").alias("keys"), F.sum("_rows").alias("rows")).alias("load"))
    summary = loads.agg(
        map_from_entries(collect_list(struct("thread_num", "load"))).alias("loads"),
        F.sum("load.keys").alias("all_keys"),
    )
    load = try_element_at("loads", "thread_num")
    key_count = coalesce(load["keys"], lit(0))
    return (
        summary.filter(col("all_keys") > 0)
        .withColumn("thread_num", explode(sequence(lit(0), lit(threads - 1))))
        .select(
            "thread_num",
            key_count.alias("key_count"),
            coalesce(load["rows"], lit(0)).alias("row_count"),
            ceil_div(key_count, chunk_size).alias("chunk_count"),
            (threads * key_count / col("all_keys")).alias("load_ratio"),
        )
    )


def balanced_splits(
    source: DataFrame, ordinals: Sequence[str], threads: int
) -> DataFrame:
    """Compute split boundaries so that key counts differ by at most one between threads.

    Returns one row per non-empty thread: ``thread_num``, ``start`` (exclusive; null for the first),
    ``end`` (inclusive) and ``key_count``.
    """
    ranking = Ranking(distinct_keys(source, ordinals), ordinals)
    end_ranks = {
        -(-ranking.count * split_num // threads) for split_num in range(1, threads + 1)
    }
    ends = ranking.rows([(rank, rank) for rank in end_ranks])
    sorted_ends = ends.agg(
        sort_array(
            collect_list(struct(RANK_COL, key_tuple(ordinals).alias("key")))
        ).alias("ends")
    )
    end = col("end")
    previous = get("ends", col("at") - 1)
    return sorted_ends.select("ends", posexplode("ends").alias("at", "end")).select(
        div((end[RANK_COL] - 1) * threads, ranking.count)
        .cast("int")
        .alias("thread_num"),
        previous["key"].alias("start"),
        end["key"].alias("end"),
        (end[RANK_COL] - coalesce(previous[RANK_COL], lit(0))).alias("key_count"),
    )


def bisect_until_balanced(
    source: DataFrame, ordinals: Sequence[str], num_splits: int
) -> DataFrame:
    """Bisect the first ordinal's range until no range holds more than ``ceil(total keys / num_splits)`` keys.

    A single value that still exceeds the limit is kept and flagged ``is_oversized``. Each pass evaluates
    several bisection levels for all overloaded ranges at once; there are at most ``num_splits`` such ranges.
    """
    weights = materialize(
        distinct_keys(source, ordinals)
        .groupBy(column(ordinals[0]).cast("long").alias("value"))
        .agg(count("*").alias("weight"))
    )
    full_range = weights.agg(
        F.min("value").alias("range_low"),
        F.max("value").alias("range_high"),
        lit(0).alias("split_depth"),
        F.sum("weight").alias("key_count"),
    )
    max_keys = -(-(full_range.first().key_count or 0) // num_splits)
    is_overloaded = (col("key_count") > max_keys) & (
        col("range_low") < col("range_high")
    )

    levels = [full_range]
    while (
        overloaded := levels[-1]
        .filter(is_overloaded)
        .select("range_low", "range_high", "split_depth")
        .collect()
    ):
        levels.append(materialize(_bisect_ranges(weights, overloaded, max_keys)))
    leaf_ranges = reduce(DataFrame.unionByName, levels).filter(~is_overloaded)
    return leaf_ranges.withColumn("is_oversized", col("key_count") > max_keys)


def _bisect_ranges(
    weights: DataFrame, overloaded: Sequence[tuple[int, int, int]], max_keys: int
) -> DataFrame:
    """Bisect the overloaded ranges up to ``_HALVINGS_PER_PASS`` levels deep and return the subranges."""
    value, low, high, depth = (
        col(name) for name in ("value", "range_low", "range_high", "split_depth")
    )
    # Overflow-safe form of floor((low + high) / 2).
    mid = low.bitwiseAND(high) + shiftright(low.bitwiseXOR(high), 1)

    def build_range(first: Column, last: Column, level: Column) -> list[Column]:
        bounds = [
            first.cast("long").alias("range_low"),
            last.cast("long").alias("range_high"),
        ]
        return [*bounds, level.alias("split_depth")]

    parent = coalesce(
        *[
            when(value.between(*r[:2]), struct(*build_range(*map(lit, r))))
            for r in overloaded
        ]
    )
    values = (
        weights.withColumn("home", parent)
        .filter(col("home").isNotNull())
        .select("value", "weight", "home.*")
    )
    step_cols = [f"step_{step}" for step in range(_HALVINGS_PER_PASS)]
    for step in step_cols:
        values = values.withColumns(
            {
                step: struct(low, high, depth),
                "range_low": when(value > mid, mid + 1).otherwise(low),
                "range_high": when(value > mid, high).otherwise(mid),
                "split_depth": depth + 1,
            }
        )
    ranges_to_split = (
        values.select("value", "weight", inline(array(*step_cols)))
        .filter(low < high)
        .groupBy(low, high, depth)
        .agg(
            F.sum("weight").alias("both"),
            F.sum(when(value <= mid, col("weight")).otherwise(0)).alias("lower"),
        )
        .filter(col("both") > max_keys)
    )
    subranges = ranges_to_split.select(
        inline(
            array(
                struct(
                    *build_range(low, mid, depth + 1), col("lower").alias("key_count")
                ),
                struct(
                    *build_range(mid + 1, high, depth + 1),
                    (col("both") - col("lower")).alias("key_count"),
                ),
            )
        )
    )
    max_depth = overloaded[0][2] + _HALVINGS_PER_PASS
    return subranges.filter(
        (col("key_count") <= max_keys) | (low == high) | (depth == max_depth)
    )
