"""Streaming normalization of JSON arrays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from keystride.functions import json_values as J
from keystride.functions.names import column
from keystride.operators import arrays
from keystride.sources.stored import StoredTable
from keystride.streaming.runner import StreamRunConfig, append_batch


class ArrayIngest:
    """Explodes a stream's JSON string column ``array_col`` into one row per element, written exactly once.

    Attributes:
        elements: the output of ``arrays.normalize``.
        receipts: every input row with its ``status`` ('ok', 'missing' or 'invalid'). Raw JSON is kept only if invalid.
        quarantined: the input rows with invalid JSON, unchanged.
    """

    def __init__(self, stream: DataFrame, array_col: str, folder: str):
        self.stream, self.array = stream, array_col
        self.elements = StoredTable(stream.sparkSession, f"{folder}/elements")
        self.receipts = StoredTable(stream.sparkSession, f"{folder}/receipts")
        self.quarantined = StoredTable(stream.sparkSession, f"{folder}/quarantined")

    def follow(self, config: StreamRunConfig) -> bool:
        """Ingest all available input."""
        return config.drain(self.stream, self._store)

    def _store(self, batch_df: DataFrame, tag: str) -> None:
        raw_json = column(self.array)
        is_invalid = col("status") == "invalid"
        status = (
            when(raw_json.isNull(), "missing")
            .when(J.is_invalid_json(raw_json), "invalid")
            .otherwise("ok")
        )
        receipts_df = batch_df.withColumn("status", status).withColumn(
            self.array, when(is_invalid, raw_json)
        )
        append_batch(self.elements, arrays.normalize(batch_df, self.array), tag)
        append_batch(self.receipts, receipts_df, tag)
        append_batch(
            self.quarantined,
            self.receipts.read_change(tag).filter(is_invalid).drop("status"),
            tag,
        )
