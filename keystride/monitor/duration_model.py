"""Predict chunk duration using only a job's registration.

Log duration is modelled as a per-handler intercept plus a shared slope on log chunk size, which
generalizes to unseen combinations of handler and size. For a (handler, chunk size) group seen in training,
the prediction blends the regression estimate with the group mean, whose weight grows with its chunk count.
Fitting needs only a single aggregation of the log, with one row per group.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    when,
)

from keystride.functions.times import seconds_between
from keystride.plans.joins import lookup_join
from keystride.sources.scratch import materialize
from keystride.sources.stored import StoredTable

_GROUP_KEY = ["sproc_name", "chunk_min"]
# Chunk count at which the group mean and the regression estimate are weighted equally.
_PRIOR_CHUNKS = 3
# Shrinks the slope toward 0 when few handlers were observed with more than one chunk size.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class DurationModel:
    """A fitted model, stored as a table with one row per (handler, chunk size) group seen in training."""

    table: StoredTable

    @classmethod
    def fit(cls, chunks: DataFrame, table: StoredTable) -> "DurationModel":
        """Fit the model on chunks with ``sproc_name``, ``chunk_min`` and positive ``secs``, and save it."""
        group_stats = chunks.groupBy(*_GROUP_KEY).agg(
            count("*").alias("chunks"), avg(log("secs")).alias("log_secs")
        )
        group_stats = materialize(group_stats.withColumn("log_size", _log_chunk_size()))
        handler_means = group_stats.groupBy("sproc_name").agg(
            _weighted_mean("log_size").alias("handler_size"),
            _weighted_mean("log_secs").alias("handler_secs"),
        )
        with_handler_means = lookup_join(group_stats, handler_means, ["sproc_name"])
        weight = col("chunks")
        centred_size = col("log_size") - col("handler_size")
        global_params = with_handler_means.agg(
            (
                F.sum(weight * centred_size * col("log_secs"))
                / (F.sum(weight * centred_size * centred_size) + _RIDGE_PENALTY)
            ).alias("slope"),
            _weighted_mean("log_size").alias("overall_size"),
            _weighted_mean("log_secs").alias("overall_secs"),
        ).first()
        param_cols = {
            name: lit(value).cast("double")
            for name, value in global_params.asDict().items()
        }
        table.replace(with_handler_means.withColumns(param_cols))
        return cls(table)

    def score(self, registrations: DataFrame) -> DataFrame:
        """Add ``predicted_secs`` to rows with ``sproc_name`` and ``chunk_min``; null if the model is empty.

        Also adds ``baseline_secs``: the group's geometric mean, or the global one for an unseen group.
        """
        model = self.table.read()
        global_params = model.select(
            "slope", "overall_size", "overall_secs"
        ).first() or (None, None, None)
        slope, overall_size, overall_secs = (
            lit(value).cast("double") for value in global_params
        )
        intercept = coalesce("handler_secs", overall_secs)
        mean_log_size = coalesce("handler_size", overall_size)
        linear_estimate = intercept + slope * (_log_chunk_size() - mean_log_size)
        group_weight = col("chunks") / (col("chunks") + _PRIOR_CHUNKS)
        handler_means = model.select(
            "sproc_name", "handler_size", "handler_secs"
        ).distinct()
        with_handler_means = lookup_join(
            registrations, handler_means, ["sproc_name"], "left"
        )
        with_group_stats = lookup_join(
            with_handler_means,
            model.select(*_GROUP_KEY, "chunks", "log_secs"),
            _GROUP_KEY,
            "left",
            registrations,
        )
        return with_group_stats.select(
            *registrations.columns,
            exp(
                linear_estimate
                + coalesce(group_weight * (col("log_secs") - linear_estimate), lit(0))
            ).alias("predicted_secs"),
            exp(coalesce("log_secs", overall_secs)).alias("baseline_secs"),
        )


def mean_absolute_log_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and the baseline against ``secs``."""
    return predictions.agg(
        count("*").alias("chunk_count"),
        avg(F.abs(log(col("predicted_secs") / col("secs")))).alias("model_error"),
        avg(F.abs(log(col("baseline_secs") / col("secs")))).alias("baseline_error"),
    )


def deadline_risk(tasks: DataFrame, jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each queued, unexpired task's estimated runtime with the time available before its deadline.

    ``jobs`` holds scored registrations with ``pending_chunks``, or a ``problem`` explaining why there is no
    count. Each chunk costs its predicted duration plus the job's throttle. A task that cannot be estimated
    gets null estimates and that ``problem``, or 'no_job', 'unknown_job' or 'no_timings' (no training data).
    """
    now = lit(as_of)
    queued_tasks = tasks.filter(
        col("started_ts").isNull() & (col("deadline_ts") > now)
    ).select(
        "task_id",
        col("crawler_job_id").alias("job_id"),
        seconds_between(greatest("wait_until_ts", now), "deadline_ts").alias(
            "available_secs"
        ),
    )
    pending_chunks = col("pending_chunks")
    secs_per_chunk = col("predicted_secs") + greatest("throttle_secs", lit(0))
    needed_secs = when(pending_chunks == 0, 0.0).otherwise(
        pending_chunks * secs_per_chunk
    )
    job_estimates = jobs.select(
        "job_id",
        pending_chunks,
        needed_secs.alias("needed_secs"),
        "problem",
        lit(True).alias("is_registered"),
    )
    problem = (
        when(col("job_id").isNull(), "no_job")
        .when(col("is_registered").isNull(), "unknown_job")
        .when(col("needed_secs").isNull(), coalesce("problem", lit("no_timings")))
    )
    is_at_risk = (col("needed_secs") > col("available_secs")).alias("is_at_risk")
    return lookup_join(queued_tasks, job_estimates, ["job_id"], "left").select(
        "task_id",
        "job_id",
        "pending_chunks",
        "needed_secs",
        "available_secs",
        is_at_risk,
        problem.alias("problem"),
    )


def _log_chunk_size() -> Column:
    return log(greatest("chunk_min", lit(1)))


def _weighted_mean(col_name: str) -> Column:
    return F.sum(col("chunks") * col(col_name)) / F.sum("chunks")
