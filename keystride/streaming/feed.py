"""Stream Parquet files from a landing directory, and replay tables into it."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import StructType

from keystride.functions.names import column
from keystride.functions.tuples import in_key_range
from keystride.session import get_shuffle_partitions
from keystride.sources.scratch import glob_paths

# Replay batches are equal in size to within a relative error of 1 / _CUT_ACCURACY.
_CUT_ACCURACY = 30
_BATCH_BYTES_PER_PARTITION = 128 << 20


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the batch input size, in bytes, that fills every shuffle partition to its target size."""
    return _BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a landing directory or a single file. Files are read in place, oldest first.

    Each micro-batch reads up to ``files_per_batch`` files if set, and otherwise about ``bytes_per_batch``
    bytes, which defaults to ``get_target_batch_bytes``.
    """

    spark: SparkSession
    folder: str
    schema: str | StructType
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Return the files as a streaming DataFrame."""
        if self.files_per_batch:
            return self._read(maxFilesPerTrigger=self.files_per_batch)
        return self._read(
            maxBytesPerTrigger=self.bytes_per_batch
            or get_target_batch_bytes(self.spark)
        )

    def _read(self, **options: int) -> DataFrame:
        if not glob_paths(self.spark, self.folder):
            raise LookupError(f"there is nothing to stream at {self.folder}")
        parent, _, name = self.folder.rstrip("/").rpartition("/")
        # Spark can stream a single file only if its path is a glob pattern.
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(f"{parent or '.'}/{{{name}}}")
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the landing directory."""
        df.write.parquet(self.folder, mode="append")

    def replay(
        self, df: DataFrame, arrival_col: str, batches: int
    ) -> Iterator[DataFrame]:
        """Write ``df`` in roughly equal batches ordered by ``arrival_col``, yielding the stream after each.

        A consumer that catches up at every yield sees the batches in order on any file system, regardless of
        file timestamps. The data is not shuffled, so each batch is internally unordered and is read whole.
        """
        percentiles = [i / batches for i in range(1, batches + 1)]
        accuracy = _CUT_ACCURACY * batches
        (quantiles,) = (
            df.agg(percentile_approx(column(arrival_col), percentiles, accuracy))
            .toArrow()[0]
            .to_pylist()
        )
        boundaries = [(value,) for value in sorted(set((quantiles or [])[:-1]))]
        for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
            in_batch = in_key_range([arrival_col], lower_bound, upper_bound)
            self.deliver(
                df.filter(
                    in_batch if lower_bound else in_batch | column(arrival_col).isNull()
                )
            )
            yield self._read()
