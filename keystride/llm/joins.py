"""Joins for tables with skewed join keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from keystride.functions.names import columns
from keystride.functions.numbers import long_array
from keystride.plans.joins import estimate_broadcast_bytes
from keystride.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
_MIN_ROWS_PER_SALT = 16


@dataclass(frozen=True)
class HotKeys:
    """Join key values that would each fill more than half of an average shuffle partition.

    Attributes:
        key: the name of the join key column.
        salts: maps the hash of each hot key to its number of salt buckets.
    """

    key: str
    salts: Mapping[int, int]

    @classmethod
    def count(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys from exact row counts. There can be at most twice as many as shuffle partitions."""
        max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
        counts = rows.select(xxhash64(key).alias("hash")).rollup("hash").count()
        top_counts = dict(
            counts.orderBy(desc("count"), "hash").limit(max_hot_keys + 1).collect()
        )
        rows_per_salt = max(top_counts.pop(None, 0) // max_hot_keys, _MIN_ROWS_PER_SALT)
        return cls(
            key,
            {
                key_hash: -(-n // rows_per_salt)
                for key_hash, n in top_counts.items()
                if n > rows_per_salt
            },
        )

    @property
    def is_hot(self) -> Column:
        return xxhash64(self.key).isin(list(self.salts))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left join, salting hot keys and replicating their lookup rows for each salt.

        The salt is a hash of the row, so a retried task sends each row to the same partition.
        """
        if not self.salts:
            return rows.join(lookup, self.key, how)
        salt_count_by_hash = map_from_arrays(
            long_array(self.salts), long_array(self.salts.values())
        )
        salt_count = when(
            self.is_hot, salt_count_by_hash[xxhash64(self.key)]
        ).otherwise(1)
        salted = rows.withColumn(
            "_salt", pmod(xxhash64(*columns(rows.columns)), salt_count)
        )
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return salted.join(replicated_lookup, [self.key, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salting the hot keys of ``rows``. ``rows`` is read twice, so it should be staged."""
    return HotKeys.count(rows, key).join(rows, lookup, how)


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` if its estimated size is at most ``MAX_BROADCAST_BYTES``; otherwise use a salted join."""
    if estimate_broadcast_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)
