"""Estimate job progress and remaining time from the log alone.

Estimates use a tuple's leading key (``lead``): its first element, if that is a 64-bit integer. They are not
clamped, and a null operand or a zero divisor yields null. For exact counts, see ``JobSet.progress``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    regr_slope,
    struct,
    try_divide,
    when,
)

from keystride.crawl.jobs import extract_thread_title
from keystride.crawl.store import get_latest_iterations
from keystride.functions import tuple_text
from keystride.functions.numbers import widen_to_decimal
from keystride.functions.times import seconds_between
from keystride.plans.joins import lookup_join
from keystride.sources.scratch import materialize

WORKER_KEY = ["job_id", "process_id"]


def resume_points(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the tuple each job resumes after: the later of its last logged tuple and its start boundary."""
    start_key = col("start_key")
    last_key = col("last_key")
    iteration_num = col("iteration_num")
    use_boundary = coalesce(start_key > last_key, start_key.isNotNull())
    resume_from = (
        when(use_boundary, "boundary")
        .when(last_key.isNotNull(), "log")
        .otherwise("none")
    )
    return (
        jobs.join(get_latest_iterations(log), "job_id", "left")
        .withColumns(
            {
                "start_key": tuple_text.sort_key(col("boundary_start_tuple")),
                "last_key": tuple_text.sort_key(col("chunk_last_tuple")),
            }
        )
        .select(
            "job_id",
            when(resume_from == "boundary", col("boundary_start_tuple"))
            .when(resume_from == "log", col("chunk_last_tuple"))
            .alias("resume_tuple"),
            resume_from.alias("resume_from"),
            iteration_num.alias("resume_iteration_num"),
            coalesce(iteration_num + 1, lit(1)).alias("next_iteration_num"),
            (iteration_num.isNull() & (resume_from == "boundary")).alias(
                "logs_boundary"
            ),
        )
    )


def worker_spans(log: DataFrame) -> DataFrame:
    """Return the row count and the ``first`` and ``last`` log rows per job and worker. Supports streaming input."""
    log_entry = struct(
        "iteration_num", "chunk_last_tuple", "started_ts", "fetched_ts", "logged_ts"
    )
    return log.groupBy(*WORKER_KEY).agg(
        count("*").alias("log_rows"),
        min_by(log_entry, "iteration_num").alias("first"),
        max_by(log_entry, "iteration_num").alias("last"),
    )


def job_progress(jobs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each logged job's latest chunk and its timings, with percent complete and seconds remaining.

    The processing rate is measured between the first and last rows of the job's latest worker.
    """
    latest_spans = spans.groupBy("job_id").agg(
        F.sum("log_rows").alias("log_rows"),
        max_by(
            struct(
                "process_id",
                when(col("log_rows") > 1, col("first")).alias("first"),
                "last",
            ),
            "last.iteration_num",
        ).alias("span"),
    )
    tuple_cols = {
        "start": "boundary_start_tuple",
        "end": "boundary_end_tuple",
        "earlier": "span.first.chunk_last_tuple",
        "reached": "span.last.chunk_last_tuple",
    }
    sample_secs = seconds_between("span.first.logged_ts", "span.last.logged_ts")
    sample_size = _lead_delta("earlier", "reached")
    remaining_size = _lead_delta("reached", "end")
    return (
        jobs.join(latest_spans, "job_id")
        .withColumns(
            {
                name: tuple_text.lead(col(tuple_col))
                for name, tuple_col in tuple_cols.items()
            }
        )
        .select(
            "job_id",
            "job_name",
            col("chunk_min").alias("chunk_size"),
            "boundary_start_tuple",
            "boundary_end_tuple",
            "log_rows",
            "span.last.iteration_num",
            "span.last.chunk_last_tuple",
            "span.process_id",
            seconds_between("span.last.started_ts", "span.last.fetched_ts").alias(
                "fetch_chunk_secs"
            ),
            seconds_between("span.last.fetched_ts", "span.last.logged_ts").alias(
                "exec_chunk_secs"
            ),
            "span.last.logged_ts",
            sample_secs.alias("est_sample_secs"),
            sample_size.alias("est_sample_size"),
            remaining_size.alias("prefix_remaining_size"),
            try_divide(
                100 * _lead_delta("start", "reached"), _lead_delta("start", "end")
            ).alias("approx_pct_progress"),
            (try_divide(remaining_size, sample_size) * sample_secs).alias(
                "approx_remaining_secs"
            ),
        )
    )


def progress_report(jobs: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Report ``job_progress`` by job name, adding the latest chunk's age at ``as_of`` (``lastdone_chunk_secs``)."""
    return (
        job_progress(jobs, worker_spans(log))
        .withColumn("logged_ts", seconds_between("logged_ts", lit(as_of)))
        .withColumnRenamed("logged_ts", "lastdone_chunk_secs")
        .drop("job_id", "log_rows", "iteration_num")
    )


def family_progress(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate thread job progress by title and identify the thread with the most remaining work.

    Only threads whose boundaries span a positive leading-key range are included; progress is clamped to it.
    """
    latest_by_job = log.groupBy("job_id").agg(
        max_by("chunk_last_tuple", "iteration_num").alias("chunk_last_tuple"),
        F.max("logged_ts").alias("logged_ts"),
    )
    tuple_cols = {
        "start": "boundary_start_tuple",
        "end": "boundary_end_tuple",
        "reached": "chunk_last_tuple",
    }
    leading_keys = struct(
        *[
            widen_to_decimal(tuple_text.lead(col(tuple_col))).alias(name)
            for name, tuple_col in tuple_cols.items()
        ]
    )
    range_size = col("end") - col("start")
    completed_size = least(greatest(col("reached") - col("start"), lit(0)), range_size)
    return (
        jobs.withColumn("title", extract_thread_title(col("job_name")))
        .filter(col("title").isNotNull())
        .join(latest_by_job, "job_id", "left")
        .select("title", "job_id", "logged_ts", inline(array(leading_keys)))
        .filter(range_size > 0)
        .groupBy("title")
        .agg(
            count("*").alias("thread_count"),
            count("logged_ts").alias("logged_threads"),
            (
                100
                * F.sum(completed_size).cast("double")
                / F.sum(range_size).cast("double")
            ).alias("pct_progress"),
            min_by("job_id", struct(completed_size - range_size, "job_id")).alias(
                "slowest_job_id"
            ),
            F.max("logged_ts").alias("last_logged_ts"),
        )
    )


def fit_progress_trend(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Fit a least-squares rate over all chunks of each job's latest worker and estimate the remaining time.

    Jobs need chunks with at least three distinct timestamps. Points are measured relative to the worker's
    minimum leading key and earliest timestamp to avoid precision loss on large values.
    """
    points = _progress_points(log)
    logged_ts = col("logged_ts")
    rate = col("lead_per_sec")
    has_lead = col("lead").isNotNull()
    worker_stats = points.groupBy(*WORKER_KEY).agg(
        F.max("iteration_num").alias("iteration_num"),
        max_by("lead", "iteration_num").alias("reached"),
        F.min("lead").alias("least_lead"),
        F.min(when(has_lead, logged_ts)).alias("earliest"),
        F.max(when(has_lead, logged_ts)).alias("latest"),
    )
    worker_struct = struct("process_id", "reached", "least_lead", "earliest", "latest")
    latest_workers = worker_stats.groupBy("job_id").agg(
        max_by(worker_struct, "iteration_num").alias("worker")
    )
    trends = (
        lookup_join(
            points.filter(has_lead),
            latest_workers.select("job_id", "worker.*"),
            WORKER_KEY,
        )
        .groupBy("job_id", "reached")
        .agg(
            count("*").alias("point_count"),
            bool_or((logged_ts > col("earliest")) & (logged_ts < col("latest"))).alias(
                "has_third_time"
            ),
            regr_slope(
                _lead_delta("least_lead", "lead"),
                seconds_between("earliest", logged_ts),
            ).alias("lead_per_sec"),
        )
        .filter("has_third_time")
    )
    remaining_secs = when(rate > 0, _lead_delta("reached", "end") / rate)
    return (
        trends.join(jobs, "job_id")
        .withColumn("end", tuple_text.lead(col("boundary_end_tuple")))
        .select("job_id", "point_count", rate, remaining_secs.alias("remaining_secs"))
    )


def backtest_estimates(log: DataFrame) -> DataFrame:
    """Return the estimated and actual seconds remaining in a worker's span at each of its interior chunks."""
    points = _progress_points(log).filter(col("lead").isNotNull())
    span_bounds = points.groupBy(*WORKER_KEY).agg(
        *[
            agg_func(col_name, "iteration_num").alias(f"{prefix}_{col_name}")
            for prefix, agg_func in (("first", min_by), ("last", max_by))
            for col_name in ("iteration_num", "lead", "logged_ts")
        ]
    )
    remaining_to_completed_ratio = try_divide(
        _lead_delta("lead", "last_lead"), _lead_delta("first_lead", "lead")
    )
    iteration_num = col("iteration_num")
    return (
        lookup_join(points, span_bounds, WORKER_KEY)
        .filter(
            (iteration_num > col("first_iteration_num"))
            & (iteration_num < col("last_iteration_num"))
        )
        .select(
            "job_id",
            "iteration_num",
            (
                remaining_to_completed_ratio
                * seconds_between("first_logged_ts", "logged_ts")
            ).alias("estimated_secs"),
            seconds_between("logged_ts", "last_logged_ts").alias("actual_secs"),
        )
    )


def _progress_points(log: DataFrame) -> DataFrame:
    """Materialize each log row's worker, iteration, timestamp and ``lead`` so its tuple is parsed only once."""
    lead = tuple_text.lead(col("chunk_last_tuple"))
    return materialize(
        log.select(*WORKER_KEY, "iteration_num", "logged_ts", lead.alias("lead"))
    )


def _lead_delta(from_lead: str, to_lead: str) -> Column:
    """Subtract two leading keys using exact decimal arithmetic, then cast the result to double."""
    return (widen_to_decimal(col(to_lead)) - col(from_lead)).cast("double")
