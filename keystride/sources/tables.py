"""The standard input tables and their declared schemas."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keystride.sources.scratch import glob_paths

SCHEMAS = {
    "work_items": """
        item_id bigint, ordinal1 bigint, ordinal2 bigint, category string, amount bigint,
        event_ts timestamp, arrived_ts timestamp, note string""",
    "work_targets": "ordinal1 bigint, ordinal2 bigint, amount bigint, written_ts timestamp",
    "crawl_jobs": """
        job_id bigint, job_name string, workset_schema string, workset_table string,
        sproc_schema string, sproc_name string, ordinal_columns string, chunk_mode string,
        chunk_min bigint, chunk_max bigint, throttle_secs double, is_forward_only smallint,
        skip_gaps smallint, sort_order string, boundary_start_tuple string, boundary_end_tuple string""",
    "crawl_iterations": """
        job_id bigint, iteration_num bigint, resume_iteration_num bigint, chunk_last_tuple string,
        process_id bigint, started_ts timestamp, fetched_ts timestamp, logged_ts timestamp""",
    "crawl_tasks": """
        task_id bigint, process_id bigint, created_ts timestamp, wait_until_ts timestamp,
        deadline_ts timestamp, started_ts timestamp, ended_ts timestamp, error_occurred smallint,
        crawler_job_id bigint""",
    "split_requests": """
        request_id bigint, requested_ts timestamp, title string, chunk_min int, chunk_max int,
        thread_count smallint, throttle_secs double, workset_schema string, workset_table string,
        sproc_schema string, sproc_name string, ordinal_columns string, min_col_vals string,
        boundary_low bigint, boundary_high bigint""",
    "job_requests": """
        request_id bigint, requested_ts timestamp, request_kind string, target_name string,
        deadline_ts timestamp, boundary_start_tuple string, boundary_end_tuple string""",
    "catalog_columns": """
        table_schema string, table_name string, column_name string, ordinal_position int,
        data_type string, is_nullable string""",
    "array_inputs": """
        array_id bigint, received_ts timestamp, key_array string, value_array string,
        account_list array<bigint>""",
    "session_calls": """
        call_id bigint, session_id bigint, called_ts timestamp, arrived_ts timestamp,
        step_value bigint, int_value bigint, dbl_value double, ts_value timestamp,
        assoc_int bigint, assoc_json string""",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_linenumber int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with the table's declared schema."""
    if table_name not in SCHEMAS:
        raise LookupError(
            f"there is no table {table_name!r}; the known ones are {sorted(SCHEMAS)}"
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, inferring the schema from its files. Raises LookupError if the table does not exist."""
    if not glob_paths(spark, get_table_path(data_dir, table_name)):
        raise LookupError(f"there is no table {table_name!r} in {data_dir}")
    return spark.read.parquet(get_table_path(data_dir, table_name))


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table, which may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts, with missing fields set to null. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
