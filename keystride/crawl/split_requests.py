"""Bulk registration of thread jobs from parallel crawl requests."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
)

from keystride.crawl.jobs import (
    FIXED_SETTINGS,
    MAX_THREADS,
    THREAD_SEPARATOR,
    get_max_job_id,
    extract_thread_number,
    extract_thread_title,
)
from keystride.crawl.store import CrawlStore
from keystride.functions import tuple_text
from keystride.functions.numbers import LONG_MAX, widen_to_decimal
from keystride.plans.joins import lookup_join
from keystride.plans.scan import OrderedScan, running_sum
from keystride.session import get_shuffle_partitions
from keystride.sources.scratch import materialize
from keystride.sources.stored import quarantine


def register_splits(store: CrawlStore, requests: DataFrame) -> DataFrame:
    """Register thread jobs for each title's earliest valid request, splitting its range evenly.

    Other requests are quarantined in ``refused_split_requests`` with a ``reason``. A request is rejected
    entirely if any of its job names already exists, so replaying requests registers no new jobs. Returns
    ``job_id``, ``request_id`` and ``thread_num`` for the new jobs.
    """
    validated_df = materialize(_validate_requests(requests, store.jobs.read()))
    is_valid = col("reason").isNull()
    request_struct = struct(*requests.columns, "least_values")
    earliest = min_by(request_struct, struct("requested_ts", "request_id")).alias(
        "request"
    )
    accepted_df = (
        validated_df.filter(is_valid).groupBy("title").agg(earliest).select("request.*")
    )
    rejected_df = validated_df.join(accepted_df, "request_id", "left_anti").fillna(
        {"reason": "title_requested_earlier"}
    )
    quarantine_table = store.table("refused_split_requests")
    quarantine(
        rejected_df.select(*requests.columns, "reason"),
        quarantine_table,
        "requests were refused",
    )

    running_totals = {"threads_so_far": running_sum(col("thread_count"))}
    cumulative_df = OrderedScan(validated_df.filter(is_valid), ["request_id"]).run(
        accepted_df, running_totals
    )
    thread_num = col("thread_num")
    # Each request explodes into up to MAX_THREADS rows, so repartition first even if the input is small.
    repartitioned_df = materialize(cumulative_df).repartition(
        get_shuffle_partitions(store.spark), "request_id"
    )
    thread_jobs = repartitioned_df.withColumn(
        "thread_num", explode(sequence(lit(0), col("thread_count") - 1))
    )
    thread_jobs = thread_jobs.withColumns(
        {
            "job_id": get_max_job_id(store)
            + col("threads_so_far")
            - col("thread_count")
            + thread_num
            + 1,
            "job_name": concat(
                "title", lit(THREAD_SEPARATOR), thread_num.cast("string")
            ),
            "boundary_start_tuple": _split_boundary_json(thread_num),
            "boundary_end_tuple": _split_boundary_json(thread_num + 1),
            **{name: lit(value) for name, value in FIXED_SETTINGS.items()},
        }
    )
    store.jobs.append(thread_jobs)
    return thread_jobs.select("job_id", "request_id", "thread_num")


def _validate_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the parsed ``least_values`` and a rejection ``reason``, which is null for valid requests."""
    job_name = col("job_name")
    # Threads are numbered from 0, so names collide if and only if a request includes the lowest number in use.
    existing_titles = jobs.groupBy(extract_thread_title(job_name).alias("title")).agg(
        F.min(extract_thread_number(job_name)).alias("lowest_taken")
    )
    is_incomplete = reduce(
        or_,
        [
            col(col_name).isNull()
            for col_name in requests.columns
            if col_name != "throttle_secs"
        ],
    )
    reason = (
        when(is_incomplete, "missing_argument")
        .when(~col("thread_count").between(1, MAX_THREADS), "bad_thread_count")
        .when(col("boundary_low") >= col("boundary_high"), "empty_range")
        .when(col("least_values").isNull(), "bad_least_values")
        .when(_split_boundary(col("thread_count")) > LONG_MAX, "range_overflow")
        .when(col("lowest_taken") < col("thread_count"), "name_taken")
    )
    return (
        lookup_join(requests, existing_titles, ["title"], "left")
        .withColumn("least_values", tuple_text.parse_integers(col("min_col_vals")))
        .withColumn("reason", reason)
    )


def _split_boundary(thread_num: Column) -> Column:
    """Return the first ordinal column's start value for thread ``thread_num``, consistent with ``EvenSplit``."""
    range_size = widen_to_decimal(col("boundary_high")) - col("boundary_low")
    thread_count = col("thread_count")
    split_size = widen_to_decimal(
        (range_size + pmod(-range_size, thread_count)) / thread_count
    )
    return col("boundary_low") + split_size * thread_num


def _split_boundary_json(thread_num: Column) -> Column:
    trailing_min_values = F.slice("least_values", 2, size("least_values"))
    return to_json(
        array_prepend(trailing_min_values, _split_boundary(thread_num).cast("long"))
    )
