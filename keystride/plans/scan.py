"""Ordered running aggregates that avoid processing a large group in a single task.

A plain window sorts each group, or the whole table, in one task. This module splits large groups into
range buckets and applies a window to each. Each bucket is also aggregated to a total, and a running
aggregate over those totals gives the carry-in from preceding buckets. The input is computed and
shuffled only once. If only global row numbers are needed, ``Ranking`` is cheaper.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from keystride.functions.names import column, columns
from keystride.plans.buckets import BUCKET_COL, UNSPLIT_BUCKET, RangeBuckets

_IS_SPLIT_COL = "_is_cut"


@dataclass(frozen=True)
class Fold:
    """Specification of a running aggregate.

    Attributes:
        value: the input expression; nulls are ignored.
        aggregate: reduces values to a single value of the same type.
        combine: the binary form of ``aggregate``, taking the earlier value first.
        reset: a non-null flag, true on rows where the aggregate restarts.
        exclusive: whether to exclude the current row from its result.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reset: Column | None = None
    exclusive: bool = False


def running_sum(value: Column, reset: Column | None = None) -> Fold:
    """Define a cumulative sum that includes the current row."""
    return Fold(value, F.sum, add, reset)


def running_count(condition: Column) -> Fold:
    """Define a cumulative count of rows matching ``condition``, including the current row."""
    return running_sum(when(condition, 1).otherwise(0).cast("long"))


def preceding_max(value: Column) -> Fold:
    """Define the maximum over all preceding rows. Equivalent to ``lag`` for monotonically increasing values."""
    return Fold(value, F.max, greatest, exclusive=True)


def single_partition_key(any_column: Column) -> Column:
    """Return a constant partition key for a window over a table of bounded size.

    The window still runs in a single task. The key only marks this as intentional, so Spark's
    warning about unpartitioned windows stays meaningful in the logs.
    """
    return F.hash(any_column) % 1


class OrderedScan:
    """Computes running aggregates ordered by ``order_by`` within each ``partition_by`` group.

    ``order_by`` must be unique within a group. The constructor samples bucket boundaries from ``like``,
    which triggers two lightweight jobs. Boundaries affect only load balancing, never results, so ``like``
    can be any cheap DataFrame with similar size and keys, such as the input before deduplication. For
    large rows, such as documents, set ``min_bucket_rows`` lower than the session setting.
    """

    def __init__(
        self,
        like: DataFrame,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        min_bucket_rows: int | None = None,
    ):
        self._groups = list(partition_by)
        self._order = columns(order_by)
        self._buckets = RangeBuckets.sample(
            like, order_by, self._groups, min_bucket_rows
        )

    def run(self, df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
        """Add one column per fold, named by its key in ``folds``. All columns of ``df`` are shuffled."""
        input_cols = {name: fold.value for name, fold in folds.items()}
        input_cols |= {
            _reset_col_name(name): fold.reset
            for name, fold in _resettable_folds(folds).items()
        }
        bucketed_df = self._shuffled(df).withColumns(input_cols)
        result_df = self._within_buckets(bucketed_df, folds)
        if self._buckets.borders:
            # One row per bucket of a large group: at most 2 * MAX_BUCKETS rows, regardless of input size.
            totals_df = self._totals(
                bucketed_df.filter(_IS_SPLIT_COL), folds
            ).repartition(1)
            join_conditions = [
                column(name).eqNullSafe(column(_carry_col_name(name)))
                for name in [*self._groups, BUCKET_COL]
            ]
            result_df = result_df.join(
                broadcast(self._inherited(totals_df, folds)),
                reduce(and_, join_conditions),
                "left",
            )
            result_df = result_df.withColumns(
                {name: _combine_with_carry(name, fold) for name, fold in folds.items()}
            )
        return result_df.select(*columns(dict.fromkeys([*df.columns, *folds])))

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group, as a 64-bit integer."""
        return self.run(df, {output_col: running_count(lit(True))})

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition by group and bucket in a single shuffle shared by the windows and the bucket totals.

        Spark reuses an exchange only if both consumers read the same rows and columns. The generator
        prevents the totals' filter and column pruning from being pushed below the shuffle.
        """
        keys = columns([*self._groups, BUCKET_COL])
        other_cols = [name for name in df.columns if name not in self._groups]
        row = struct(
            *columns(other_cols),
            (col(BUCKET_COL) != UNSPLIT_BUCKET).alias(_IS_SPLIT_COL),
        )
        return (
            self._buckets.assign(df)
            .repartition(*keys)
            .select(*keys, inline(array(row)))
        )

    def _bucket_window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(
            *columns([*self._groups, BUCKET_COL, *extra_keys])
        ).orderBy(*self._order)

    def _within_buckets(self, df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
        """Compute the running aggregates within each bucket, ignoring preceding buckets."""
        running_window = _cumulative_window(self._bucket_window(), 0)
        segment_ids = {
            _segment_col_name(name): count_if(column(_reset_col_name(name))).over(
                running_window
            )
            for name in _resettable_folds(folds)
        }
        results = {}
        for name, fold in folds.items():
            window = (
                self._bucket_window()
                if fold.reset is None
                else self._bucket_window(_segment_col_name(name))
            )
            results[name] = fold.aggregate(column(name)).over(
                _cumulative_window(window, -1 if fold.exclusive else 0)
            )
        return df.withColumns(segment_ids).withColumns(results)

    def _totals(self, df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
        """Return one row per bucket with each fold's aggregate since its last reset and whether it was reset."""
        window = self._bucket_window()
        last_segment_values = {}
        for name in _resettable_folds(folds):
            reset_count = count_if(column(_reset_col_name(name)))
            is_last_segment = reset_count.over(
                _cumulative_window(window, 0)
            ) == reset_count.over(_cumulative_window(window, Window.unboundedFollowing))
            last_segment_values[name] = when(is_last_segment, column(name))
        return (
            df.withColumns(last_segment_values)
            .groupBy(*columns([*self._groups, BUCKET_COL]))
            .agg(
                *[
                    fold.aggregate(column(name)).alias(name)
                    for name, fold in folds.items()
                ],
                *[
                    F.max(column(_reset_col_name(name))).alias(_reset_col_name(name))
                    for name in _resettable_folds(folds)
                ],
            )
        )

    def _inherited(self, totals_df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
        """Return one row per bucket with each fold's carry-in: its value at the end of the previous bucket."""
        group_cols = columns(self._groups) or [single_partition_key(col(BUCKET_COL))]
        running_window = _cumulative_window(
            Window.partitionBy(*group_cols).orderBy(BUCKET_COL), 0
        )
        segment_ids = {
            _segment_col_name(name): count_if(column(_reset_col_name(name))).over(
                running_window
            )
            for name in _resettable_folds(folds)
        }
        end_values = {}
        for name, fold in folds.items():
            segment_cols = (
                [] if fold.reset is None else [column(_segment_col_name(name))]
            )
            window = Window.partitionBy(*group_cols, *segment_cols).orderBy(BUCKET_COL)
            end_values[name] = fold.aggregate(column(name)).over(
                _cumulative_window(window, 0)
            )
        group_window = Window.partitionBy(*group_cols).orderBy(BUCKET_COL)
        return (
            totals_df.withColumns(segment_ids)
            .withColumns(end_values)
            .select(
                *[
                    column(name).alias(_carry_col_name(name))
                    for name in [*self._groups, BUCKET_COL]
                ],
                *[
                    lag(column(name)).over(group_window).alias(_carry_col_name(name))
                    for name in folds
                ],
            )
        )


def _combine_with_carry(name: str, fold: Fold) -> Column:
    """Combine a bucket's local result with its carry-in, which applies only before the first reset."""
    local = column(name)
    carry = column(_carry_col_name(name))
    if fold.reset is not None:
        carry = when(column(_segment_col_name(name)) == 0, carry)
    return (
        when(carry.isNull(), local)
        .when(local.isNull(), carry)
        .otherwise(fold.combine(carry, local))
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _resettable_folds(folds: Mapping[str, Fold]) -> dict[str, Fold]:
    return {name: fold for name, fold in folds.items() if fold.reset is not None}


def _reset_col_name(name: str) -> str:
    return f"_reset_{name}"


def _segment_col_name(name: str) -> str:
    return f"_stretch_{name}"


def _carry_col_name(name: str) -> str:
    return f"_carried_{name}"
