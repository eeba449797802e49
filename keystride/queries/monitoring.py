"""Reports and audits over the job registry, the iteration log and the task queue."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keystride.monitor import activity, chains, log_audits, progress, registry_audits
from keystride.monitor.duration_model import DurationModel, mean_absolute_log_errors
from keystride.queries.shared import AS_OF, create_store
from keystride.sources.tables import read_table

logger = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2025, 3, 24, tzinfo=UTC)


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged job's latest chunk, its timings, percent complete and estimated seconds remaining."""
    return progress.progress_report(
        _jobs(spark, data_dir), _log(spark, data_dir), AS_OF
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key tuple each job will resume after, and the source of that tuple."""
    return progress.resume_points(_jobs(spark, data_dir), _log(spark, data_dir))


def thread_family_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate thread job progress by title and identify the thread with the most remaining work."""
    return progress.family_progress(_jobs(spark, data_dir), _log(spark, data_dir))


def progress_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the chunks of each job's latest worker for a more stable remaining-time estimate."""
    return progress.fit_progress_trend(_jobs(spark, data_dir), _log(spark, data_dir))


def remaining_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimated and actual remaining time as of each logged chunk."""
    return progress.backtest_estimates(_log(spark, data_dir))


def log_check_enumerated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the log's numbering: each iteration should resume from the immediately preceding one."""
    return log_audits.check_iteration_sequence(_log(spark, data_dir))


def log_check_executed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the log's key order: no chunk's range should contain another iteration's last tuple."""
    return log_audits.check_key_order(_log(spark, data_dir))


def double_run_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chunks that ran while another worker was processing the same job, with the overlap duration."""
    return log_audits.find_overlapping_chunks(_log(spark, data_dir))


def resume_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's root and depth in its resume chain, flagging broken chains and side branches."""
    return chains.resume_chains(_log(spark, data_dir))


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's runs and restarts, with fetch, execution and pause durations."""
    return activity.log_runs(_log(spark, data_dir))


def task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each background task's status and, for tasks in progress, the time since their last activity."""
    tasks = read_table(spark, data_dir, "crawl_tasks")
    return activity.task_status(
        tasks, _jobs(spark, data_dir), _log(spark, data_dir), AS_OF
    )


def load_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crawl load by schema and hour of the week, including idle hours."""
    return activity.load_by_week_hour(_jobs(spark, data_dir), _log(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent chunks per schema, for sizing thread counts."""
    return activity.peak_concurrency(_jobs(spark, data_dir), _log(spark, data_dir))


def approx_chunk_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chunk duration percentiles per handler, for choosing chunk sizes and deadlines."""
    return activity.chunk_time_percentiles(
        _jobs(spark, data_dir), _log(spark, data_dir)
    )


def resolve_job_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job's source table exists and resolve its ordinal columns against the catalog."""
    resolved = registry_audits.resolve_columns(
        _jobs(spark, data_dir), read_table(spark, data_dir, "catalog_columns")
    )
    return resolved.select(
        "job_id", "source_exists", "found_columns", "missing_columns"
    )


def job_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job with a valid key range, count overlapping jobs with the same source, handler and ordinals."""
    return registry_audits.range_overlaps(_jobs(spark, data_dir))


def job_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between the key ranges of jobs with the same source, handler and ordinals."""
    return registry_audits.range_gaps(_jobs(spark, data_dir))


def chunk_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a chunk duration model on earlier log rows, save it, and return its predictions for later rows."""
    store = create_store(spark, "duration-model")
    chunks = activity.resumed_chunks(
        _jobs(spark, data_dir), _log(spark, data_dir)
    ).filter(col("secs") > 0)
    is_training = col("logged_ts") < lit(TRAIN_BEFORE)
    model = DurationModel.fit(chunks.filter(is_training), store.table("model"))

    predictions = store.table("test_predictions")
    predictions.append(
        model.score(chunks.filter(~is_training)).filter(
            col("predicted_secs").isNotNull()
        )
    )
    errors = store.table("test_errors")
    errors.append(mean_absolute_log_errors(predictions.read()))
    logger.info(
        "chunk duration model in %s: %s",
        model.table.path,
        errors.read().first().asDict(),
    )
    return predictions.read().select(
        "job_id", "iteration_num", col("secs").alias("actual_secs"), "predicted_secs"
    )


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_jobs")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_iterations")
