"""Publish external Parquet tables that any engine can read through the catalog or directly from their files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from keystride.functions.names import columns, quoted
from keystride.functions.tuples import has_non_null_key
from keystride.sources.scratch import ManagedDirectory, generate_scratch_path


def publish(
    df: DataFrame,
    table_name: str,
    key_cols: Sequence[str] = (),
    parent: str | None = None,
) -> str:
    """Write a DataFrame as the Parquet table ``table_name`` and compute its statistics.

    Each call writes to a new directory under ``parent`` (default: the shared scratch directory) and updates
    the catalog only after the data is written and validated. A failed write leaves the table unchanged, and
    previous files remain available to their readers. If ``key_cols`` is given, the output is sorted by key
    and null or duplicate keys are rejected. Returns the output directory.
    """
    spark = df.sparkSession
    identifier = ".".join(map(quoted, table_name.split(".")))
    if (
        spark.catalog.tableExists(identifier)
        and spark.catalog.getTable(identifier).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} is a view or a managed table, and cannot be replaced by publishing"
        )

    out_dir = ManagedDirectory(
        spark,
        (
            f"{parent}/{uuid.uuid4().hex}"
            if parent
            else generate_scratch_path(spark, "table")
        ),
    )
    try:
        (df.orderBy(*columns(key_cols)) if key_cols else df).write.parquet(
            out_dir.path, mode="append"
        )
        if key_cols:
            _validate_primary_key(
                spark.read.schema(df.schema).parquet(out_dir.path), key_cols
            )
    except Exception:
        out_dir.remove()
        raise
    spark.sql(f"DROP TABLE IF EXISTS {identifier}")
    spark.catalog.createTable(
        identifier, out_dir.path, "parquet", df.schema.toNullable()
    )
    columns_clause = (
        f"FOR COLUMNS {', '.join(map(quoted, key_cols))}" if key_cols else ""
    )
    spark.sql(f"ANALYZE TABLE {identifier} COMPUTE STATISTICS {columns_clause}")
    return out_dir.path


def _validate_primary_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    key_counts = df.groupBy(*columns(key_cols)).agg(count("*").alias("_rows"))
    if violation := key_counts.filter(
        ~has_non_null_key(key_cols) | (col("_rows") > 1)
    ).first():
        raise ValueError(
            f"the key {list(key_cols)} is null or repeated at {violation[:-1]}"
        )
