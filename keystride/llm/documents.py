"""Shared helpers for document operators: text access, join keys and Arrow UDFs."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keystride.session import add_library_to_worker_path

# Documents are large, so ordered scans over them use much smaller ranges than scans over keys.
MIN_BUCKET_DOCUMENTS = 64
# Limit how many results are held as Python objects, which use far more memory than Arrow arrays.
_RESULT_BATCH_SIZE = 128

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes documents even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *extra_cols)


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, nesting its columns to avoid name collisions."""
    key = document_key(*extra_cols)
    # Keys read from storage have nullable fields. Match that type to avoid a cast and an extra shuffle in joins.
    stored_type = docs.select(key).schema[0].dataType.toNullable()
    return docs.select(key.cast(stored_type).alias("key"), struct("*").alias("row"))


def apply_text_udf(
    spark: SparkSession, func: Callable[[bytes], Any], result_type: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text`` in an Arrow UDF. Null text is passed as empty bytes."""
    add_library_to_worker_path(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(start, _RESULT_BATCH_SIZE)
            for start in range(0, len(texts) or 1, _RESULT_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array([func(text.as_py()) for text in chunk], arrow_type)
                for chunk in chunks
            ]
        )

    return process_batch(text_or_empty().cast("binary"))


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on the workers."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batch_by_bytes(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about ``target_bytes`` of a string or binary column."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // target_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
