"""Running aggregates that reset on null: a cumulative sum and the values associated with the running maximum."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from keystride.functions.names import column, columns
from keystride.functions.numbers import exact_sum
from keystride.functions.tuples import key_tuple
from keystride.plans.scan import Fold, OrderedScan, running_count

STATE_COL = "running_state"


@dataclass(frozen=True)
class Counter:
    """Cumulative sum of the ``step`` column, from 0. A null step resets it to 0; 64-bit overflow raises an error."""

    step: str
    output: str = "counter"

    def fold(self, order_by: Sequence[str]) -> Fold:
        # Sum as decimals, because a bucket's partial sum can overflow 64 bits even if the counter never does.
        step = column(self.step)
        return Fold(coalesce(step, lit(0)), exact_sum, add, reset=step.isNull())

    def state(self, folded: Column) -> Column:
        return coalesce(
            folded.try_cast("long"),
            raise_error(f"the counter {self.output} does not fit 64 bits"),
        )

    def outputs(self, state: Column) -> dict[str, Column]:
        return {self.output: state}


@dataclass(frozen=True)
class RowNumber:
    """A 1-based row number that never resets."""

    output: str = "row_num"

    def fold(self, order_by: Sequence[str]) -> Fold:
        return running_count(lit(True))

    def state(self, folded: Column) -> Column:
        return folded

    def outputs(self, state: Column) -> dict[str, Column]:
        return {self.output: state}


@dataclass(frozen=True)
class AssocMax:
    """Running argmax that copies columns from the row with the greatest ``compare`` since the last reset.

    Ties go to the later row. A row with a null ``compare`` resets the maximum and outputs its own values;
    the next row always replaces it. ``carry`` maps output names to columns of the selected row.
    """

    compare: str
    carry: Mapping[str, str]

    def fold(self, order_by: Sequence[str]) -> Fold:
        sort_key = struct(
            column(self.compare).alias("value"), key_tuple(order_by).alias("position")
        )
        payload = struct(
            *[column(source).alias(output) for output, source in self.carry.items()]
        )
        return Fold(
            value=struct(sort_key.alias("standing"), payload.alias("carried")),
            aggregate=lambda candidate: max_by(candidate, candidate["standing"]),
            combine=lambda earlier, later: when(
                earlier["standing"] > later["standing"], earlier
            ).otherwise(later),
            reset=column(self.compare).isNull(),
        )

    def state(self, folded: Column) -> Column:
        return folded

    def outputs(self, state: Column) -> dict[str, Column]:
        return {output: state["carried"][output] for output in self.carry}


@dataclass(frozen=True)
class RunningAggregator:
    """Computes running aggregates ordered by ``order_by`` within each ``partition_by`` group.

    ``order_by`` must be unique within a partition. Without ``partition_by``, the whole table is one
    sequence. Large partitions and long runs without a reset are still distributed across tasks.
    """

    functions: Sequence[Counter | RowNumber | AssocMax]
    order_by: Sequence[str]
    partition_by: Sequence[str] = ()

    def apply(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add each function's output columns to every row. See ``OrderedScan`` for ``like``."""
        return self.outputs(self.resume(df, None, like))

    def resume(
        self,
        df: DataFrame,
        saved_state: DataFrame | None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``STATE_COL``, the state after each row, resuming from the ``final_state`` of earlier rows."""
        scan = OrderedScan(
            df if like is None else like, self.order_by, self.partition_by
        )
        named_functions = self._named_functions()
        folds = {
            name: function.fold(self.order_by)
            for name, function in named_functions.items()
        }
        if saved_state is None:
            folded = scan.run(df, folds)
        else:
            seeded = df.unionByName(saved_state, allowMissingColumns=True)
            folded = scan.run(
                seeded, {name: _resume_fold(name, fold) for name, fold in folds.items()}
            )
            folded = folded.filter(col(STATE_COL).isNull())

        state = struct(
            *[
                function.state(col(name)).alias(name)
                for name, function in named_functions.items()
            ]
        )
        return folded.withColumn(STATE_COL, state).drop(*named_functions)

    def outputs(self, df: DataFrame) -> DataFrame:
        """Replace ``STATE_COL`` in a ``resume`` or ``final_state`` result with the functions' output columns."""
        output_cols: dict[str, Column] = {}
        for name, function in self._named_functions().items():
            output_cols |= function.outputs(col(STATE_COL)[name])
        return df.withColumns(output_cols).drop(STATE_COL)

    def final_state(self, state_df: DataFrame) -> DataFrame:
        """Return the last ``order_by`` position and its state for each partition of a ``resume`` result."""
        last = max_by(
            key_tuple([*self.order_by, STATE_COL]), key_tuple(self.order_by)
        ).alias("last")
        last_rows = (
            state_df.groupBy(*columns(self.partition_by))
            .agg(last)
            .filter(col("last").isNotNull())
        )
        return last_rows.select(*columns(self.partition_by), "last.*")

    def _named_functions(self) -> dict[str, Counter | RowNumber | AssocMax]:
        return {
            f"function_{index}": function
            for index, function in enumerate(self.functions)
        }


def _resume_fold(name: str, fold: Fold) -> Fold:
    """Adapt a fold to treat the saved state as a seed row holding the aggregate of all earlier rows."""
    is_new_row = col(STATE_COL).isNull()
    return replace(
        fold,
        value=when(is_new_row, fold.value).otherwise(col(STATE_COL)[name]),
        reset=None if fold.reset is None else is_new_row & fold.reset,
    )


def counter_segments(
    df: DataFrame,
    step_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one summary row per counter segment between resets.

    A segment starts at a partition's first row and at every later reset. The output has a 1-based
    ``segment_num``, ``row_count``, ``final_counter`` and ``peak_counter``, plus the ``order_by`` values of
    the segment's first row (``first``) and of the last row where the counter was at its maximum (``peak``).
    """
    counter = Counter(step_col)
    folds = {
        "counter": counter.fold(order_by),
        "_resets": running_count(column(step_col).isNull()),
        "_opening": Fold(
            struct(key_tuple(order_by), column(step_col).isNull().alias("is_reset")),
            F.min,
            least,
        ),
    }
    folded = OrderedScan(df if like is None else like, order_by, partition_by).run(
        df, folds
    )
    segment_num = col("_resets") + when(col("_opening.is_reset"), 0).otherwise(1)
    position = key_tuple(order_by)
    return (
        folded.withColumn("counter", counter.state(col("counter")))
        .groupBy(*columns(partition_by), segment_num.alias("segment_num"))
        .agg(
            F.min(position).alias("first"),
            count("*").alias("row_count"),
            max_by("counter", position).alias("final_counter"),
            F.max("counter").alias("peak_counter"),
            max_by(position, struct("counter", position)).alias("peak"),
        )
    )
