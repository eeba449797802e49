"""Range bucketing: split an ordered table into key ranges of roughly equal size.

Boundaries are sampled once and embedded in the plan as literals. A row's bucket depends only on
its key, so the assignment is deterministic across query branches and task retries.
``repartitionByRange`` does not guarantee this unless its result is materialized first.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from keystride.functions.names import column, columns
from keystride.functions.tuple_text import LOSSLESS_JSON_OPTIONS
from keystride.session import get_shuffle_partitions

BUCKET_COL = "_bucket"
UNSPLIT_BUCKET = -1
_BUCKET_KEY_COL = "_bucket_key"

# Buckets are hash-partitioned, so using several per partition reduces skew from collisions.
_BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 32768
_SAMPLES_PER_BUCKET = 16
# Session config for the minimum planned rows per bucket. Below this, splitting costs more than it saves.
MIN_BUCKET_ROWS_CONF = "spark.keystride.minBucketRows"
_DEFAULT_MIN_BUCKET_ROWS = "50000"


def sample_distinct(
    rows: DataFrame, col_names: Sequence[str], one_in: int
) -> DataFrame:
    """Return a uniform sample of roughly ``1 / one_in`` of the distinct tuples.

    Sampling is hash-based, so duplicates do not bias it and only the sampled tuples are shuffled.
    """
    return (
        rows.select(*columns(col_names))
        .filter(xxhash64(*columns(col_names)) % max(one_in, 1) == 0)
        .distinct()
    )


def hash_is_in(cols: Sequence[Column], hashes: Iterable[int]) -> Column:
    """Return whether the ``xxhash64`` of ``cols`` is in ``hashes``."""
    return xxhash64(*cols).isin(list(hashes))


@dataclass(frozen=True)
class RangeBuckets:
    """Range boundaries that split a table's large groups, or the whole table, by sort key.

    Attributes:
        groups: the grouping columns.
        key: a struct of the grouping and ordering columns, used as an ascending sort key.
        borders: the sorted boundary values of ``key``, serialized as JSON.
        large_groups: hashes of the groups large enough to split.
    """

    groups: Sequence[str]
    key: Column
    borders: Sequence[str]
    large_groups: Sequence[int]

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        groups: Sequence[str] = (),
        min_rows: int | None = None,
    ) -> "RangeBuckets":
        """Compute boundaries from a sample sized by the shuffle partition count rather than the data volume.

        ``min_rows`` overrides the session's ``MIN_BUCKET_ROWS_CONF`` setting.
        """
        spark = rows.sparkSession
        key_names = [*groups, *order_by]
        key = struct(*[column(name).alias(f"k{i}") for i, name in enumerate(key_names)])
        group_hash = xxhash64(*columns(groups)) if groups else lit(0)

        row_count = rows.count()
        buckets_by_size = row_count // (
            min_rows
            or int(spark.conf.get(MIN_BUCKET_ROWS_CONF, _DEFAULT_MIN_BUCKET_ROWS))
        )
        bucket_count = min(
            buckets_by_size,
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
            MAX_BUCKETS,
        )
        if bucket_count < 2:
            return cls(groups, key, borders=[], large_groups=[])

        sample_size = _SAMPLES_PER_BUCKET * bucket_count
        samples = (
            sample_distinct(rows, key_names, one_in=-(-row_count // sample_size))
            .orderBy(*columns(key_names))
            .limit(2 * sample_size)
            .select(
                to_json(key, LOSSLESS_JSON_OPTIONS).alias("key"),
                group_hash.alias("group"),
            )
            .collect()
        )
        stride = max(1, -(-len(samples) // bucket_count))
        group_counts = Counter(row.group for row in samples)
        return cls(
            groups=groups,
            key=key,
            borders=[
                row.key
                for row in samples[stride - 1 : -1 : stride]
                if group_counts[row.group] > stride
            ],
            large_groups=[
                group_hash
                for group_hash, count in group_counts.items()
                if count > stride
            ],
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``BUCKET_COL``: non-decreasing in sort order within a large group, ``UNSPLIT_BUCKET`` otherwise.

        Uses a binary search with one small projection per level. A higher-order function would be
        interpreted, as would generated code that exceeds the JIT compiler's size limit.
        """
        if not self.borders:
            return rows.withColumn(BUCKET_COL, _prevent_inlining(lit(UNSPLIT_BUCKET)))
        is_split = (
            hash_is_in(columns(self.groups), self.large_groups)
            if self.groups
            else lit(True)
        )
        key_type = rows.select(self.key).schema[0].dataType.toNullable()
        node = col(BUCKET_COL)
        rows = rows.withColumns(
            {
                _BUCKET_KEY_COL: when(is_split, self.key.cast(key_type)),
                BUCKET_COL: lit(0),
            }
        )
        for level in reversed(range(len(self.borders).bit_length())):
            midpoints_json = (
                "[" + ",".join(self.borders[2**level - 1 :: 2 ** (level + 1)]) + "]"
            )
            boundary = get(
                from_json(
                    lit(midpoints_json), ArrayType(key_type), LOSSLESS_JSON_OPTIONS
                ),
                node,
            )
            rows = rows.withColumn(
                BUCKET_COL,
                node * 2 + when(col(_BUCKET_KEY_COL) > boundary, 1).otherwise(0),
            )
        return rows.withColumn(
            BUCKET_COL,
            _prevent_inlining(
                when(col(_BUCKET_KEY_COL).isNull(), UNSPLIT_BUCKET).otherwise(node)
            ),
        ).drop(_BUCKET_KEY_COL)


def _prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so the optimizer cannot inline it into a downstream filter or join key.

    Each binary search level references the previous one twice, so inlining would grow the expression exponentially.
    """
    return explode(array(value))
