"""Running counters and running maxima with associated values over session_calls."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from keystride.operators.running import (
    AssocMax,
    Counter,
    RowNumber,
    RunningAggregator,
    counter_segments,
)
from keystride.queries.shared import create_table
from keystride.sources.tables import read_table

CALL_ORDER = ("called_ts", "call_id")
SESSION_KEY = ("session_id",)
SECOND_RUN_FROM = datetime(2025, 3, 16, tzinfo=UTC)


def running_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running sum of step values per session, resetting on a null step."""
    calls = _read_calls(spark, data_dir, *SESSION_KEY, "step_value")
    counter_df = RunningAggregator(
        [Counter("step_value")], CALL_ORDER, SESSION_KEY
    ).apply(calls.distinct(), like=calls)
    return counter_df.select("call_id", "session_id", "counter")


def running_counter_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a global running counter and row number in call order, across all sessions."""
    calls = _read_calls(spark, data_dir, "step_value")
    counter_df = RunningAggregator(
        [Counter("step_value"), RowNumber()], CALL_ORDER
    ).apply(calls.distinct(), like=calls)
    return counter_df.select("call_id", "counter", "row_num")


def assoc_max_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's running integer maximum since the last reset, with its associated values."""
    return _session_maxima(spark, data_dir, "int_value")


def assoc_max_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's running floating-point maximum since the last reset, with its associated values."""
    return _session_maxima(spark, data_dir, "dbl_value")


def assoc_max_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's running timestamp maximum since the last reset, with its associated values."""
    return _session_maxima(spark, data_dir, "ts_value")


def assoc_max_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the call with the maximum integer since the last reset, in call order across all sessions."""
    carry_cols = {
        "holder_call_id": "call_id",
        "max_value": "int_value",
        "max_assoc_int": "assoc_int",
    }
    calls = _read_calls(spark, data_dir, "int_value", "assoc_int")
    max_df = RunningAggregator([AssocMax("int_value", carry_cols)], CALL_ORDER).apply(
        calls.distinct(), like=calls
    )
    return max_df.select("call_id", *carry_cols)


def assoc_max_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values from each account's largest and latest entries, breaking ties by highest item ID."""

    def max_struct(compare_col: str, carry_cols: Sequence[str]) -> Column:
        return F.max(
            when(
                col(compare_col).isNotNull(),
                struct(compare_col, "item_id", *carry_cols),
            )
        )

    return (
        read_table(spark, data_dir, "work_items")
        .filter(col("ordinal1").isNotNull())
        .groupBy("ordinal1")
        .agg(
            max_struct("amount", ["category"]).alias("largest"),
            max_struct("event_ts", ["amount"]).alias("latest"),
        )
        .select("ordinal1", "largest.*", "latest.*")
        .toDF(
            "ordinal1",
            "max_amount",
            "max_item_id",
            "max_category",
            "latest_ts",
            "latest_item_id",
            "latest_amount",
        )
    )


def counter_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counter value and the call at which it peaked for each session segment between resets."""
    calls = _read_calls(spark, data_dir, *SESSION_KEY, "step_value")
    return counter_segments(
        calls.distinct(), "step_value", CALL_ORDER, SESSION_KEY, like=calls
    ).select(
        "session_id",
        "segment_num",
        col("first.call_id").alias("first_call_id"),
        col("row_count").alias("call_count"),
        "final_counter",
        "peak_counter",
        col("peak.call_id").alias("peak_call_id"),
    )


def running_state_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process calls in two runs, resuming the second from stored state; the values match a single run."""
    aggregates = [
        Counter("step_value"),
        AssocMax("int_value", {"max_assoc_int": "assoc_int"}),
    ]
    aggregator = RunningAggregator(aggregates, CALL_ORDER, SESSION_KEY)
    results = create_table(spark, "running-results")
    state = create_table(spark, "running-state", key=SESSION_KEY)
    calls = _read_calls(
        spark, data_dir, *SESSION_KEY, "step_value", "int_value", "assoc_int"
    )
    is_first_run = col("called_ts") < lit(SECOND_RUN_FROM)
    for run_num, batch_df in enumerate(
        [calls.filter(is_first_run), calls.filter(~is_first_run)], 1
    ):
        resumed = aggregator.resume(
            batch_df.distinct(), state.read() if state.exists() else None, like=batch_df
        )
        results.append(
            resumed.withColumn("run_num", lit(run_num)), tag=f"run-{run_num}"
        )
        state.upsert(aggregator.final_state(results.read_change(f"run-{run_num}")))
    return aggregator.outputs(results.read()).select(
        "call_id", "run_num", "counter", "max_assoc_int"
    )


def _read_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "session_calls").select(*CALL_ORDER, *columns)


def _session_maxima(spark: SparkSession, data_dir: str, compare_col: str) -> DataFrame:
    carry_cols = {
        "max_value": compare_col,
        "max_assoc_int": "assoc_int",
        "max_assoc_json": "assoc_json",
    }
    calls = _read_calls(spark, data_dir, *SESSION_KEY, *carry_cols.values())
    # Exclude the comparison column from the deduplication key, where -0.0 would be normalized to 0.0.
    deduped_df = calls.dropDuplicates(
        [name for name in calls.columns if name != compare_col]
    )
    max_df = RunningAggregator(
        [AssocMax(compare_col, carry_cols)], CALL_ORDER, SESSION_KEY
    ).apply(deduped_df, like=calls)
    return max_df.select("call_id", "session_id", *carry_cols)
