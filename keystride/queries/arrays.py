"""Jobs that convert the arrays in array_inputs to rows and columns, and collect keys back into arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, size, to_json

from keystride.functions.numbers import exact_sum
from keystride.functions.sql_functions import create_array_functions
from keystride.operators import arrays
from keystride.plans.joins import lookup_join
from keystride.queries.shared import create_table
from keystride.sources.stored import quarantine
from keystride.sources.tables import read_table

RECORD_COLUMNS = {
    "sku": "string",
    "qty": "bigint",
    "price": "double",
    "active": "boolean",
}

_PROFILE_SQL = """
SELECT element_ord, json_type, count(*) AS element_count, count_if(signed IS NULL) AS overflow_count,
    sum(CAST(signed AS decimal(28, 0))) AS signed_sum, sum(CAST(unsigned AS decimal(28, 0))) AS unsigned_sum
FROM (SELECT cast_elements(value_array) AS elements FROM {inputs}) LATERAL VIEW inline(elements) e
GROUP BY element_ord, json_type"""


def array_normalize_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode JSON arrays into rows of position and raw element."""
    return arrays.normalize(_read_and_validate_values(spark, data_dir), "value_array")


def array_normalize_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode JSON arrays into rows of position and signed 64-bit integer, using lenient casts."""
    return arrays.normalize_signed(
        _read_and_validate_values(spark, data_dir), "value_array"
    )


def array_normalize_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode JSON arrays into rows of position and unsigned 64-bit integer; negative values wrap around."""
    return arrays.normalize_unsigned(
        _read_and_validate_values(spark, data_dir), "value_array"
    )


def array_flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively flatten nested arrays into leaf values with their paths."""
    return arrays.flatten_nested(_values(spark, data_dir), "value_array")


def array_to_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each JSON array as a tuple string."""
    return arrays.to_tuple_text(_values(spark, data_dir), "value_array")


def array_to_columns_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip key and value arrays into long format, with one row per value."""
    return arrays.to_pairs(
        _read_and_validate_pairs(spark, data_dir), "key_array", "value_array"
    )


def array_to_columns_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each pair of key and value arrays into one record with typed columns."""
    return arrays.to_columns(
        _read_and_validate_pairs(spark, data_dir),
        "key_array",
        "value_array",
        RECORD_COLUMNS,
    )


def array_profile_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile array elements and their lenient casts by position and JSON type, using Spark SQL."""
    create_array_functions(spark)
    return spark.sql(_PROFILE_SQL, inputs=_read_and_validate_values(spark, data_dir))


def array_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode account lists, keeping element positions, and join each element to its account's totals."""
    inputs_df = read_table(spark, data_dir, "array_inputs")
    elements_df = inputs_df.select(
        "array_id", posexplode("account_list").alias("element_ord", "ordinal1")
    )
    items_df = (
        read_table(spark, data_dir, "work_items")
        .select("item_id", "ordinal1", "amount", "event_ts")
        .distinct()
    )
    totals_df = items_df.groupBy("ordinal1").agg(
        count("*").alias("item_count"),
        exact_sum(col("amount")).alias("amount_sum"),
        F.max("event_ts").alias("last_event_ts"),
    )
    joined_df = lookup_join(elements_df, totals_df, ["ordinal1"], "left").fillna(
        {"item_count": 0}
    )
    return joined_df.select(
        *elements_df.columns, "item_count", "amount_sum", "last_event_ts"
    )


def rows_to_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each account's entry numbers into sorted JSON arrays of at most 65,536 elements."""
    chunks_df = arrays.pack(
        read_table(spark, data_dir, "work_items"), ["ordinal1"], "ordinal2"
    )
    return chunks_df.select(
        "ordinal1",
        "piece_num",
        size("elements").alias("element_count"),
        to_json("elements").alias("entries_json"),
    )


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "array_inputs").select("array_id", "value_array")


def _read_and_validate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    values_df = _values(spark, data_dir)
    quarantine(
        arrays.invalid_rows(values_df, "value_array"),
        create_table(spark, "invalid-arrays"),
        "arrays are not JSON",
    )
    return values_df


def _read_and_validate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs_df = read_table(spark, data_dir, "array_inputs").select(
        "array_id", "key_array", "value_array"
    )
    invalid_df = arrays.invalid_pair_rows(pairs_df, "key_array", "value_array")
    quarantine(
        invalid_df, create_table(spark, "unpairable-arrays"), "rows cannot be paired"
    )
    return pairs_df
