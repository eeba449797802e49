"""Generate integer sequences, expand ranges into rows and detect gaps in keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit

from keystride.functions.names import column, columns
from keystride.functions.numbers import div, widen_to_decimal
from keystride.operators.keys import distinct_keys, non_null_keys
from keystride.plans.scan import OrderedScan, preceding_max
from keystride.session import get_shuffle_partitions

# Bit widths of the standard sequences: 0..1, 0..15, 0..255 and 0..65535.
STANDARD_BITS = {"bool": 1, "nibble": 4, "tiny": 8, "small": 16}

# Ranges are split into successively smaller blocks of these lengths before being exploded into single values.
_BLOCK_LENGTHS = (2**28, 2**13)


def sequence(spark: SparkSession, bits: int) -> DataFrame:
    """Generate the integers from 0 to ``2**bits - 1`` as column ``v``, using the narrowest type that fits."""
    if not 1 <= bits <= 62:
        raise ValueError(f"a sequence has 1 to 62 bits, not {bits}")
    data_type = "short" if bits < 16 else "int" if bits < 32 else "long"
    return spark.range(2**bits).select(col("id").cast(data_type).alias("v"))


def key_grid(spark: SparkSession, height: int, width: int) -> DataFrame:
    """Generate every pair of ``ordinal1`` below ``height`` and ``ordinal2`` below ``width``, without a cross join."""
    index = col("id")
    return spark.range(height * width).select(
        div(index, width).alias("ordinal1"), (index % width).alias("ordinal2")
    )


def expand_ranges(
    ranges: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    A single range may be as large as a whole table, so its blocks are repartitioned across the cluster
    before they are exploded. An inverted range produces no rows.
    """
    low, high = col("_low"), col("_high")
    blocks = ranges.withColumns({"_low": first, "_high": last}).filter(low <= high)
    for length in _BLOCK_LENGTHS:
        blocks = blocks.withColumn("_low", explode(F.sequence(low, high, lit(length))))
        blocks = blocks.withColumn("_high", low + least(high - low, lit(length - 1)))
        blocks = blocks.repartition(
            get_shuffle_partitions(ranges.sparkSession), *columns(blocks.columns)
        )
    return blocks.withColumn(output_col, explode(F.sequence(low, high))).drop(
        "_low", "_high"
    )


def gaps(source: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Find the ranges of integers missing between each group's minimum and maximum ``value_col``.

    Only adjacent keys are compared, so the cost is independent of gap width.
    """
    ordinals = [*group_by, value_col]
    scan = OrderedScan(non_null_keys(source, ordinals), [value_col], group_by)
    keys = scan.run(
        distinct_keys(source, ordinals), {"_previous": preceding_max(column(value_col))}
    )
    previous = col("_previous")
    return keys.filter(previous + 1 < column(value_col)).select(
        *columns(group_by),
        (previous + 1).alias("gap_first"),
        (column(value_col) - 1).alias("gap_last"),
        widen_to_decimal(widen_to_decimal(column(value_col)) - previous - 1).alias(
            "missing_count"
        ),
    )
