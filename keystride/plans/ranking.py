"""Global row numbering without a window function.

The table is sorted once with Spark's range-partitioned sort and written to shared storage along with
each row's position in its partition. Partition sizes give the offsets that convert positions to ranks.
Because the rows are materialized, ranks remain stable after executor loss.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from keystride.functions.numbers import long_array
from keystride.functions.tuples import SortKey, any_of
from keystride.sources.scratch import materialize, generate_scratch_path

RANK_COL = "_rank"
_PART, _PLACE = "_part", "_place"

# An inclusive (first, last) range of ranks.
Span = tuple[int, int]


class _RankedFile(NamedTuple):
    path: str
    part: int
    first_rank: int
    last_rank: int
    rank_minus_place: int


class Ranking:
    """A global ranking of ``rows`` by ``order_by``, which must be a unique key. The sort runs on construction.

    Attributes:
        count: the number of rows.
        totals: the sum of each integer expression in ``tally`` over all rows. Computed in the same
            pass as the partition sizes, so no extra Spark job is needed.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str | SortKey],
        folder: str | None = None,
        tally: Sequence[Column] = (),
    ):
        sorted_df = rows.orderBy(
            *[
                (SortKey(key) if isinstance(key, str) else key).order()
                for key in order_by
            ]
        )
        indexed_df = sorted_df.withColumns(
            {_PART: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
        folder = folder or generate_scratch_path(rows.sparkSession, "ranking")
        self._stored = materialize(indexed_df, folder)

        # Collects one row per file, so the result is bounded by the shuffle partition count.
        by_file = self._stored.groupBy("_metadata.file_name", _PART)
        file_stats = by_file.agg(
            F.min(_PLACE).alias("first"), count("*"), *map(F.sum, tally)
        ).collect()
        self.count = 0
        self.totals = [0] * len(tally)
        self._files = []
        for name, partition_id, first_pos, row_count, *sums in sorted(
            file_stats, key=lambda row: row["first"]
        ):
            first_rank = self.count + 1
            self.count = self.count + row_count
            self._files.append(
                _RankedFile(
                    f"{folder}/{name}",
                    partition_id,
                    first_rank,
                    self.count,
                    first_rank - first_pos,
                )
            )
            self.totals = [
                total + (value or 0) for total, value in zip(self.totals, sums)
            ]

    def rows(self, spans: Sequence[Span] | None = None) -> DataFrame:
        """Return the rows with a 1-based ``RANK_COL``. With ``spans``, read only matching files and row groups."""
        stored_df = self._stored if spans is None else self._within(spans)
        offsets = {file.part: file.rank_minus_place for file in self._files}
        offset_array = long_array(
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        )
        return stored_df.withColumn(
            RANK_COL, col(_PLACE) + get(offset_array, _PART)
        ).drop(_PART, _PLACE)

    def _within(self, spans: Sequence[Span]) -> DataFrame:
        paths, position_spans = set(), []
        for first, last in _merge_spans(spans):
            if files := [
                file
                for file in self._files
                if file.first_rank <= last and first <= file.last_rank
            ]:
                paths.update(file.path for file in files)
                position_spans.append(
                    (
                        first - files[0].rank_minus_place,
                        last - files[-1].rank_minus_place,
                    )
                )
        stored_df = self._stored
        if len(paths) < len(self._files):
            stored_df = stored_df.sparkSession.read.schema(stored_df.schema).parquet(
                *sorted(paths)
            )
        return stored_df.filter(in_spans(col(_PLACE), position_spans))


def in_spans(rank: Column, spans: Sequence[Span]) -> Column:
    """Return whether ``rank`` falls within any of the spans."""
    return any_of([rank.between(first, last) for first, last in _merge_spans(spans)])


def _merge_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans to keep filter predicates short."""
    merged: list[Span] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(merged[-1][1], last)
        else:
            merged.append((first, last))
    return merged
