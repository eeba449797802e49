"""Data quality checks for iteration logs, and ingestion of external logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    stack,
    struct,
    try_add,
    unix_micros,
    when,
)

from keystride.functions import json_values as J
from keystride.functions import tuple_text
from keystride.plans.joins import lookup_join
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.plans.scan import OrderedScan, running_sum
from keystride.sources.scratch import materialize
from keystride.sources.stored import StoredTable, quarantine

LOG_KEY = ["job_id", "iteration_num"]


def check_iteration_sequence(log: DataFrame) -> DataFrame:
    """Check whether each row resumed from ``iteration_num - 1`` and whether that iteration exists."""
    iteration_num = col("iteration_num")
    resume_num = col("resume_iteration_num")
    successors = log.select(
        "job_id",
        try_add(iteration_num, lit(1)).alias("iteration_num"),
        lit(True).alias("found"),
    )
    is_consecutive = when(resume_num.isNull(), iteration_num == 1).otherwise(
        try_add(resume_num, lit(1)).eqNullSafe(iteration_num)
    )
    return log.join(successors, LOG_KEY, "left").select(
        *LOG_KEY,
        is_consecutive.alias("is_consecutively_enumerated"),
        col("found").isNotNull().alias("has_previous")
    )


def check_key_order(log: DataFrame) -> DataFrame:
    """For each row, count the job's other rows whose last tuple falls between the previous row's and its own.

    Rows are ranked by job and tuple. The count is derived from the difference between the highest rank of
    the row's tuple and the lowest rank of the previous row's tuple, which avoids a range self-join.
    """
    tuple_key_cols = ["job_id", "key"]
    iteration_num = col("iteration_num")
    keyed_log = log.select(
        *LOG_KEY, tuple_text.sort_key(col("chunk_last_tuple")).alias("key")
    )
    ranked = Ranking(keyed_log, [*tuple_key_cols, "iteration_num"]).rows()
    rank_ranges = ranked.groupBy(*tuple_key_cols).agg(
        F.min(RANK_COL).alias("first"), F.max(RANK_COL).alias("last")
    )
    duplicate_keys = materialize(rank_ranges.filter(col("first") < col("last")))
    first_rank, last_rank = (
        when(col("key").isNotNull(), coalesce(col_name, RANK_COL))
        for col_name in ("first", "last")
    )

    def build_bound(
        target_iteration: Column, low: Column, high: Column, is_logged: bool
    ) -> Column:
        fields = {
            "iteration_num": target_iteration,
            "low": low,
            "high": high,
            "is_logged": lit(is_logged),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    # A row's tuple is its own upper bound and the lower bound of the next iteration, which may not be in the log.
    bounds = array(
        build_bound(iteration_num, lit(None), last_rank, True),
        build_bound(try_add(iteration_num, lit(1)), first_rank, lit(None), False),
    )
    between_count = greatest(F.max("high") - F.max("low") - 1, lit(0))
    return (
        lookup_join(ranked, duplicate_keys, tuple_key_cols, "left")
        .select("job_id", inline(bounds))
        .groupBy(*LOG_KEY)
        .agg(
            between_count.alias("between_count"), F.max("is_logged").alias("is_logged")
        )
        .filter("is_logged")
        .select(
            *LOG_KEY,
            "between_count",
            (col("between_count") == 0).alias("is_consecutively_executed")
        )
    )


def find_overlapping_chunks(log: DataFrame) -> DataFrame:
    """Return chunks that ran while another worker was active on the same job, with their ``overlap_secs``.

    A sweep line over start and end events tracks each job's cumulative time with two or more active workers.
    A chunk's overlap is the increase in that total from its start to its end, which avoids a range self-join.
    """
    chunks = log.filter(col("started_ts") < col("logged_ts"))
    endpoints = stack(
        lit(2), unix_micros("started_ts"), lit(1), unix_micros("logged_ts"), lit(-1)
    )
    events = chunks.select(*LOG_KEY, "process_id", endpoints.alias("at", "step"))
    order_cols = ["at", "step", "iteration_num"]
    event_micros = col("at")
    chunk_delta = col("step")
    active_workers = col("workers")

    def detect_crossing(count: Column, delta: Column, threshold: int) -> Column:
        """Return 1 where ``count`` rises to ``threshold``, -1 where it drops below it, and 0 otherwise."""
        return (count >= threshold).cast("long") - (count - delta >= threshold).cast(
            "long"
        )

    with_open_chunks = OrderedScan(events, order_cols, ["job_id", "process_id"]).run(
        events, {"open": running_sum(chunk_delta)}
    )
    worker_delta = detect_crossing(col("open"), chunk_delta, 1)
    job_scan = OrderedScan(events, order_cols, ["job_id"])
    with_worker_counts = materialize(
        job_scan.run(with_open_chunks, {"workers": running_sum(worker_delta)})
    )
    jobs_with_overlap = (
        with_worker_counts.filter(
            (active_workers >= 2) | (active_workers - worker_delta >= 2)
        )
        .select("job_id")
        .distinct()
    )
    with_overlap_totals = job_scan.run(
        lookup_join(with_worker_counts, jobs_with_overlap, ["job_id"], "left_semi"),
        {
            "closed": running_sum(
                -detect_crossing(active_workers, worker_delta, 2) * event_micros
            )
        },
    )
    cumulative_overlap = col("closed") + when(
        active_workers >= 2, event_micros
    ).otherwise(0)
    overlaps = with_overlap_totals.groupBy(*LOG_KEY, "process_id").agg(
        (F.sum(-chunk_delta * cumulative_overlap) / 1e6).alias("overlap_secs")
    )
    return overlaps.filter(col("overlap_secs") > 0)


def validate_log_rows(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: 'unknown_job', 'bad_tuple', 'dangling_link', 'bad_times' or 'ok'."""
    key_lengths = jobs.select(
        "job_id",
        coalesce(
            array_size(J.native_array_elements(col("ordinal_columns"))), lit(0)
        ).alias("width"),
    )
    resume_num = col("resume_iteration_num")
    # Rows without a resume link join to themselves, which always matches and avoids skew on a null join key.
    keyed_log = log.withColumn("linked_num", coalesce(resume_num, "iteration_num"))
    known_iterations = log.select(
        "job_id",
        col("iteration_num").alias("linked_num"),
        lit(True).alias("link_found"),
    )
    validation_status = (
        when(col("width").isNull(), "unknown_job")
        .when(
            ~tuple_text.length(col("chunk_last_tuple")).eqNullSafe(col("width")),
            "bad_tuple",
        )
        .when(col("link_found").isNull(), "dangling_link")
        .when(
            (col("started_ts") > col("fetched_ts"))
            | (col("fetched_ts") > col("logged_ts")),
            "bad_times",
        )
        .otherwise("ok")
    )
    with_key_lengths = lookup_join(keyed_log, key_lengths, ["job_id"], "left")
    with_links = lookup_join(
        with_key_lengths,
        known_iterations,
        ["job_id", "linked_num"],
        "left",
        like=keyed_log,
    )
    return with_links.select(*log.columns, validation_status.alias("verdict"))


def load_log(
    log: DataFrame,
    jobs: DataFrame,
    target_table: StoredTable,
    quarantine_table: StoredTable,
    load_name: str,
) -> None:
    """Append an external log's valid rows to ``target_table`` and its invalid rows to ``quarantine_table``.

    Rows are clustered by job so that reading one job's log can skip unrelated files. Loads are
    idempotent per ``load_name``.
    """
    validated = materialize(validate_log_rows(log, jobs))
    is_valid = col("verdict") == "ok"
    quarantine(
        validated.filter(~is_valid),
        quarantine_table,
        "log rows were rejected",
        tag=load_name,
    )
    valid_rows = validated.filter(is_valid).drop("verdict")
    target_table.append(
        valid_rows.repartitionByRange(*LOG_KEY).sortWithinPartitions(*LOG_KEY),
        tag=load_name,
    )
