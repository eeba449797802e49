"""Stage DataFrames on shared storage to truncate lineage between the steps of an operator."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keystride.session import eager_shuffle_cleanup
from keystride.sources.scratch import glob_paths, generate_scratch_path

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to a new folder, by default under ``spark.checkpoint.dir``, and read them back."""
    spark = rows.sparkSession
    path = path or generate_scratch_path(spark, "stage")
    with eager_shuffle_cleanup(spark):
        rows.write.option(_SUCCESS_MARKER_CONF, "true").parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def stage_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Reuse the committed output under ``folder`` if there is any; otherwise stage ``compute()`` there.

    Each attempt writes to its own subdirectory, so partial output is never read and does not block retries.
    """
    if success_markers := glob_paths(spark, f"{folder}/attempt-*/_SUCCESS"):
        return spark.read.parquet(min(success_markers).removesuffix("/_SUCCESS"))
    return stage(compute(), f"{folder}/attempt-{uuid.uuid4().hex}")
