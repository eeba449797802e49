"""Test helpers for building small DataFrames, comparing results and inspecting query plans."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keystride.sources.tables import create_literal_df

PRODUCTION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
# Disable automatic broadcast joins so Spark plans joins as it would for large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def create_pushdown_test_df(
    spark: SparkSession, path: Path, lower_bound: int, upper_bound: int
) -> DataFrame:
    """Create a Parquet-backed DataFrame with ``id`` from 0 to 999 for testing predicate pushdown.

    Every row group also contains a null. Groups outside the bounds are deliberately corrupted, so reads must skip them.
    """
    ids = [
        value
        for first_id in range(0, 1000, 100)
        for value in [*range(first_id, first_id + 100), None]
    ]
    pq.write_table(
        pa.table({"id": ids}), path, row_group_size=101, use_dictionary=False
    )
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    for row_group in set(range(10)) - set(
        range(lower_bound // 100, upper_bound // 100)
    ):
        offset = metadata.row_group(row_group).column(0).data_page_offset
        content[offset : offset + 64] = bytes(64)
    path.write_bytes(content)
    return spark.read.parquet(str(path))


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    return _arrow_to_tuples(df.toArrow())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has the expected rows, in any order. Doubles are compared with a relative tolerance."""
    _assert_equal(_arrow_to_tuples(df.toArrow()), [tuple(row) for row in expected])


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    _assert_equal(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan that ``explain`` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in schema]


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[values.to_pylist() for values in table.columns]))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _assert_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
