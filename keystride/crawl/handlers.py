"""Built-in handlers. All are idempotent, so the same chunks can be safely reprocessed."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, max_by, sort_array, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keystride.crawl.plan import Wave
from keystride.crawl.waves import Handler
from keystride.functions.names import column, columns
from keystride.functions.tuples import key_tuple
from keystride.session import eager_shuffle_cleanup
from keystride.sources.stored import StoredTable


def make_insert_handler(
    target: StoredTable, transform: Callable[[Wave], DataFrame] = lambda wave: wave.keys
) -> Handler:
    """Return a handler that inserts ``transform(wave)`` into a keyed target, skipping existing keys.

    The output must include the ordinals, which are used to prune the target scan.
    """
    return lambda wave: target.insert_new(
        transform(wave), within=wave.scope if target.exists() else None
    )


def make_chunk_handler(
    target: StoredTable, process_chunk: Callable[[pa.Table], pa.Table], schema: str
) -> Handler:
    """Return a handler that calls ``process_chunk`` once per chunk with its sorted keys and upserts the results.

    Each chunk is packed into one row, and chunks are distributed across executors. ``schema`` describes the
    output of ``process_chunk``, which is written with the target's key columns, ``job_id`` and ``iteration_num``.
    """
    chunk_cols = ("job_id", "iteration_num")
    result_schema = StructType.fromDDL(f"job_id bigint, iteration_num bigint, {schema}")
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                process_chunk(pa.Table.from_struct_array(keys.values))
                for keys in batch["keys"]
            ]
            chunk_indices = np.repeat(
                np.arange(len(results)), [result.num_rows for result in results]
            )
            output = pa.concat_tables(results, promote_options="default")
            for name in chunk_cols:
                output = output.append_column(name, batch[name].take(chunk_indices))
            yield from output.select(arrow_schema.names).cast(
                arrow_schema
            ).combine_chunks().to_batches()

    def handle(wave: Wave) -> None:
        sorted_keys = sort_array(collect_list(key_tuple(wave.ordinals))).alias("keys")
        target.upsert(
            wave.keys.groupBy(*chunk_cols)
            .agg(sorted_keys)
            .mapInArrow(process_batches, result_schema)
        )

    return handle


def make_upsert_handler(
    target: StoredTable,
    value_cols: list[str],
    version: str,
    tie_break: str,
    written: str,
) -> Handler:
    """Return a handler that upserts the latest source row per key into a target keyed by the ordinals.

    The latest row has the highest ``version``, then ``tie_break``. Its ``value_cols`` are written if the
    key is new to the target or its version exceeds the target's ``written`` column, which is then
    set to that version. ``merge_result`` is set to 'inserted' or 'updated'.
    """

    def handle(wave: Wave) -> None:
        key_cols = columns(wave.ordinals)
        payload = struct(*columns(value_cols), column(version).alias(written))
        latest_df = (
            wave.rows(*value_cols, version, tie_break)
            .groupBy(*key_cols)
            .agg(max_by(payload, key_tuple([version, tie_break])).alias("_row"))
            .select(*key_cols, "_row.*")
        )
        existing_df = target.read(key_filter=wave.scope).select(
            *key_cols, struct(column(written)).alias("_stored")
        )
        merged_df = latest_df.join(existing_df, list(wave.ordinals), "left").withColumn(
            "merge_result", _merge_result(written)
        )
        target.upsert(merged_df.where(col("merge_result").isNotNull()).drop("_stored"))

    return handle


def _merge_result(written: str) -> Column:
    existing = col("_stored")
    return when(existing.isNull(), "inserted").when(
        column(written) > existing[written], "updated"
    )


def make_archive_handler(live: StoredTable, archive: StoredTable) -> Handler:
    """Return a handler that copies a wave's source rows to ``archive``, then deletes their keys from ``live``.

    Both tables are keyed by the ordinals. The archive also stores each row's ``iteration_num``. The work
    source should include the archived rows, so that a run that fails after a delete still logs those
    chunks on retry.
    """

    def handle(wave: Wave) -> None:
        with eager_shuffle_cleanup(archive.spark):
            archive.insert_new(
                wave.rows(*live.columns).drop("job_id"), within=wave.scope
            )
        live.delete(wave.keys)

    return handle
