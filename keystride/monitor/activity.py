"""Job activity reports: runs, task status, load and chunk durations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    stack,
    struct,
    when,
)

from keystride.functions.numbers import exact_sum, floor_div
from keystride.functions.times import (
    HOURS_PER_WEEK,
    micros_between,
    seconds_between,
    total_seconds,
    week_hour,
)
from keystride.plans.joins import lookup_join
from keystride.plans.scan import OrderedScan, preceding_max, running_count, running_sum
from keystride.sources.scratch import materialize

# A percentile's rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 2000


def log_runs(log: DataFrame, block_size: int = 2**16) -> DataFrame:
    """Sessionize the log into runs and return one row per run with its timings.

    A run is a maximal sequence of a job's consecutive log rows from the same worker. The log is
    pre-aggregated into partial runs within blocks of ``block_size`` iteration numbers, so only the partial
    runs need a job-wide ordered scan.
    """
    partial_runs = materialize(_partial_runs_by_block(log, block_size))
    scan = OrderedScan(partial_runs, ["first_num"], ["job_id"])
    with_previous = scan.run(
        partial_runs,
        {"previous": preceding_max(struct("first_num", "process_id", "logged_ts"))},
    )
    is_run_start = ~col("process_id").eqNullSafe(col("previous.process_id"))
    return (
        scan.run(with_previous, {"run_num": running_count(is_run_start)})
        .groupBy("job_id", "run_num", "process_id")
        .agg(
            F.min("first_num").alias("first_iteration_num"),
            F.max("last_num").alias("last_iteration_num"),
            F.sum("log_rows").alias("log_rows"),
            total_seconds(col("fetch_micros")).alias("fetch_secs"),
            total_seconds(col("exec_micros")).alias("exec_secs"),
            min_by(
                seconds_between("previous.logged_ts", "started_ts"), "first_num"
            ).alias("pause_secs"),
        )
    )


def _partial_runs_by_block(log: DataFrame, block_size: int) -> DataFrame:
    iteration_num = col("iteration_num")
    process_id = col("process_id")
    block_window = Window.partitionBy("job_id", "block").orderBy(iteration_num)
    return (
        log.withColumn("block", floor_div(iteration_num, block_size))
        .withColumn("is_change", process_id != lag(process_id).over(block_window))
        .withColumn(
            "piece",
            count_if("is_change").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("job_id", "block", "piece", process_id)
        .agg(
            F.min(iteration_num).alias("first_num"),
            F.max(iteration_num).alias("last_num"),
            count("*").alias("log_rows"),
            exact_sum(micros_between("started_ts", "fetched_ts")).alias("fetch_micros"),
            exact_sum(micros_between("fetched_ts", "logged_ts")).alias("exec_micros"),
            min_by("started_ts", iteration_num).alias("started_ts"),
            max_by("logged_ts", iteration_num).alias("logged_ts"),
        )
    )


def task_status(
    tasks: DataFrame, jobs: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each task's ``status`` and, if in progress, the time since its last activity (``silent_secs``)."""
    now = lit(as_of)
    last_logged = log.groupBy("job_id").agg(F.max("logged_ts").alias("logged_ts"))
    job_info = jobs.select("job_id", "job_name").join(last_logged, "job_id", "full")
    unstarted_status = (
        when(col("deadline_ts") <= now, "expired")
        .when(col("wait_until_ts") > now, "waiting")
        .otherwise("available")
    )
    status = (
        when(col("started_ts").isNull(), unstarted_status)
        .when(col("error_occurred") != 0, "failed")
        .when(col("ended_ts").isNotNull(), "done")
        .when(col("deadline_ts") < now, "overdue")
        .otherwise("running")
    )
    inactive_secs = when(
        status.isin("running", "overdue"),
        seconds_between(greatest("started_ts", "logged_ts"), now),
    )
    return lookup_join(
        tasks.withColumnRenamed("crawler_job_id", "job_id"),
        job_info,
        ["job_id"],
        "left",
    ).select(
        "task_id",
        "job_name",
        status.alias("status"),
        inactive_secs.alias("silent_secs"),
    )


def load_by_week_hour(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate log rows, jobs and busy seconds by source schema and hour of week, including idle hours."""
    busy_micros = greatest(micros_between("started_ts", "logged_ts"), lit(0))
    by_job = log.groupBy("job_id", week_hour("logged_ts").alias("week_hour")).agg(
        count("*").alias("log_rows"), exact_sum(busy_micros).alias("busy_micros")
    )
    by_schema = (
        by_job.join(jobs, "job_id")
        .groupBy("workset_schema", "week_hour")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            count("*").alias("job_count"),
            total_seconds(col("busy_micros")).alias("busy_secs"),
        )
    )
    hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("week_hour")
    hour_spine = (
        jobs.select("workset_schema").distinct().select("workset_schema", hours)
    )
    return hour_spine.join(by_schema, ["workset_schema", "week_hour"], "left").fillna(0)


def peak_concurrency(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each source schema's peak concurrency (``peak_chunks``) and when it was first reached (``peak_ts``).

    A chunk is active over the half-open interval ``[started_ts, logged_ts)``. Concurrency is a running
    sum over start and end events, which avoids a self-join.
    """
    chunks = log.filter(col("started_ts") < col("logged_ts")).select(
        "job_id", "started_ts", "logged_ts"
    )
    events = lookup_join(
        chunks, jobs.select("job_id", "workset_schema"), ["job_id"]
    ).select(
        "workset_schema",
        stack(lit(2), "started_ts", lit(1), "logged_ts", lit(-1)).alias("ts", "step"),
    )
    deltas = materialize(
        events.groupBy("workset_schema", "ts").agg(F.sum("step").alias("step"))
    )
    concurrency = OrderedScan(deltas, ["ts"], ["workset_schema"]).run(
        deltas, {"level": running_sum(col("step"))}
    )
    first_reached = concurrency.groupBy("workset_schema", "level").agg(
        F.min("ts").alias("ts")
    )
    return first_reached.groupBy("workset_schema").agg(
        F.max("level").alias("peak_chunks"), max_by("ts", "level").alias("peak_ts")
    )


def resumed_chunks(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return log rows for resumed chunks of registered jobs, with handler, chunk size and duration (``secs``)."""
    chunks = log.filter(col("resume_iteration_num").isNotNull()).select(
        "job_id",
        "iteration_num",
        "logged_ts",
        seconds_between("fetched_ts", "logged_ts").alias("secs"),
    )
    return lookup_join(
        chunks, jobs.select("job_id", "sproc_name", "chunk_min"), ["job_id"]
    )


def chunk_time_percentiles(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the maximum and approximate p50, p95 and p99 chunk durations per handler."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "secs", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        resumed_chunks(jobs, log)
        .groupBy("sproc_name")
        .agg(
            count("*").alias("chunk_count"),
            F.max("secs").alias("max_secs"),
            *[quantiles[i].alias(f"p{pct}_secs") for i, pct in enumerate(percentiles)],
        )
    )
