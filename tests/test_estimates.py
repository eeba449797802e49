"""Tests for approximations and model predictions against exact results, and log traversal at various block lengths."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from keystride.monitor.activity import log_runs
from keystride.monitor.chains import resume_chains
from keystride.monitor.duration_model import DurationModel, deadline_risk
from keystride.monitor.log_audits import find_overlapping_chunks
from keystride.operators.estimates import approx_split_boundaries
from keystride.queries import (
    job_sets,
    job_sets_sql,
    monitoring,
    monitoring_sql,
    shared_sql,
    splits,
)
from keystride.queries.shared import AS_OF
from keystride.queries.shared_sql import KEYS_CTE, seconds
from keystride.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    collect_rows,
)

CHUNKS_SQL = f"""
SELECT job_id, iteration_num, sproc_name, chunk_min, {seconds("fetched_ts", "logged_ts")} AS secs, logged_ts
FROM crawl_iterations JOIN crawl_jobs USING (job_id) WHERE resume_iteration_num IS NOT NULL"""


def test_approx_boundaries_are_existing_keys_near_exact_boundaries(spark, data_dir):
    keys = (
        connect_duckdb(data_dir)
        .sql(f"WITH {KEYS_CTE} FROM keys ORDER BY ALL")
        .fetchall()
    )
    boundaries = sorted(collect_rows(splits.approx_balanced_splits(spark, data_dir)))
    assert [boundary[0] for boundary in boundaries] == list(range(1, 8))
    for split_num, *key in boundaries:
        assert (
            abs(keys.index(tuple(key)) + 1 - split_num * len(keys) / 8)
            <= 0.01 * len(keys) + 1
        )


def test_approx_boundaries_are_accurate_on_skewed_data_larger_than_sample(spark):
    skewed_df = spark.range(450_000).select(
        when(col("id") < 300_000, col("id")).otherwise(5).alias("id")
    )
    boundaries = collect_rows(approx_split_boundaries(skewed_df, ["id"], threads=4))
    assert len(boundaries) == 3 and all(
        abs(key - split_num * 75_000) <= 3000 for split_num, key in boundaries
    )


def test_approx_work_sizes_are_within_five_percent(spark, data_dir):
    conn = connect_duckdb(data_dir)
    sizes = collect_rows(splits.approx_work_size(spark, data_dir))
    assert [size[0] for size in sizes] == [
        "ordinal1",
        "ordinal1,ordinal2",
        "category,event_ts",
        "item_id",
    ]
    for ordinals, valid_count, null_count, key_count, chunk_count in sizes:
        rows = conn.sql(f"SELECT {ordinals} FROM work_items").fetchall()
        valid_rows = [row for row in rows if None not in row]
        assert (valid_count, null_count, chunk_count) == (
            len(valid_rows),
            len(rows) - len(valid_rows),
            math.ceil(key_count / 300),
        )
        assert key_count == pytest.approx(len(set(valid_rows)), rel=0.05, abs=2)


def test_approx_hot_prefixes_match_exact_heavy_hitters(spark, data_dir):
    expected_sql = f"""
        SELECT ordinal1, count(*) AS approx_rows FROM work_items WHERE ordinal1 IS NOT NULL GROUP BY ordinal1
        QUALIFY count(*) >= {splits.HOT_KEY_FRACTION} * sum(count(*)) OVER ()"""
    assert_matches_sql(
        splits.approx_hot_prefixes(spark, data_dir), expected_sql, data_dir
    )


def test_chunk_time_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations_sql = (
        f"SELECT sproc_name, list(secs ORDER BY secs) FROM ({CHUNKS_SQL}) GROUP BY 1"
    )
    durations_by_handler = dict(connect_duckdb(data_dir).sql(durations_sql).fetchall())
    for handler, count, max_secs, *percentiles in collect_rows(
        monitoring.approx_chunk_time_percentiles(spark, data_dir)
    ):
        secs = durations_by_handler.pop(handler)
        assert (count, max_secs) == (len(secs), secs[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            tolerance = 0.005 * count + 1
            assert value in secs
            assert (
                bisect_left(secs, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(secs, value) + tolerance
            )
    assert not durations_by_handler


def test_duration_model_is_no_worse_than_geometric_mean_baseline_on_holdout(
    spark, data_dir
):
    training, holdout = defaultdict(list), {}
    for job_id, iteration_num, handler, chunk_size, secs, logged_ts in (
        connect_duckdb(data_dir).sql(f"{CHUNKS_SQL} AND secs > 0").fetchall()
    ):
        if logged_ts < monitoring.TRAIN_BEFORE:
            training[handler, chunk_size].append(math.log(secs))
        else:
            holdout[job_id, iteration_num] = (handler, chunk_size), secs
    all_log_secs = [value for values in training.values() for value in values]
    baseline_error = fmean(
        abs(fmean(training.get(features, all_log_secs)) - math.log(secs))
        for features, secs in holdout.values()
    )

    predictions_df = monitoring.chunk_duration_model(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("predicted_secs"),
        [(*chunk, secs) for chunk, (_, secs) in holdout.items()],
    )
    model_error = fmean(
        abs(math.log(predicted / actual))
        for _, _, actual, predicted in collect_rows(predictions_df)
    )
    assert model_error <= 1.1 * baseline_error + 0.01


def test_saved_model_extrapolates_to_unseen_chunk_size(spark, store):
    chunks = [("copy", 10, 1.0), ("copy", 100, 10.0), ("mask", 10, 5.0)] * 200
    DurationModel.fit(
        create_df(spark, chunks, "sproc_name string, chunk_min long, secs double"),
        store.table("model"),
    )
    new_job_df = create_df(spark, [("mask", 1000)], "sproc_name string, chunk_min long")
    assert DurationModel(store.table("model")).score(
        new_job_df
    ).first().predicted_secs == pytest.approx(500, rel=0.02)


def test_task_is_at_risk_when_processing_and_throttling_exceed_available_time(spark):
    past, soon, later = (AS_OF + timedelta(seconds=secs) for secs in (-50, 75, 100))
    queued_tasks = [(1, 1, past, later), (2, 1, soon, later), (3, 2, soon, later)]
    queued_tasks += [
        (6, None, past, later),
        (7, 9, past, later),
        (8, 3, past, later),
        (9, 4, past, later),
    ]
    excluded_tasks = [(4, 1, past, past), (5, 1, past, later, past)]
    timestamp_fields = (
        "wait_until_ts timestamp, deadline_ts timestamp, started_ts timestamp"
    )
    tasks_df = create_df(
        spark,
        queued_tasks + excluded_tasks,
        f"task_id long, crawler_job_id long, {timestamp_fields}",
    )
    jobs_schema = "job_id long, pending_chunks long, predicted_secs double, throttle_secs double, problem string"
    jobs = [
        (1, 10, 2.0, 1.0),
        (2, 10, 2.0, None),
        (3, None, 2.0, None, "other_source"),
        (4, 10, None, None),
    ]
    estimates = [
        (1, 1, 10, 30.0, 100.0, False),
        (2, 1, 10, 30.0, 25.0, True),
        (3, 2, 10, 20.0, 25.0, False),
    ]
    problems = {
        (6, None, None): "no_job",
        (7, 9, None): "unknown_job",
        (8, 3, None): "other_source",
    }
    problems[9, 4, 10] = "no_timings"
    expected = [(*task, None) for task in estimates] + [
        (*task, None, 100.0, None, reason) for task, reason in problems.items()
    ]
    assert_rows_equal(
        deadline_risk(tasks_df, create_df(spark, jobs, jobs_schema), AS_OF), expected
    )


def test_every_pending_task_has_estimate_or_reported_problem(spark, data_dir):
    risks_df = job_sets.task_deadline_risk(spark, data_dir)
    expected_sql = f"""
    SELECT task_id, pending_chunks, pending_chunks > 0 AS needs_time, pending_chunks IS NULL AS has_problem
    FROM crawl_tasks LEFT JOIN ({job_sets_sql.EXACT_PROGRESS}) ON job_id = crawler_job_id
    WHERE started_ts IS NULL AND deadline_ts > {shared_sql.AS_OF}"""
    flags = {
        "needs_time": col("needed_secs") > 0,
        "has_problem": col("problem").isNotNull(),
    }
    actual_df = risks_df.withColumns(flags).select("task_id", "pending_chunks", *flags)
    assert_matches_sql(actual_df, expected_sql, data_dir)


@pytest.mark.parametrize("block_length", [1, 7])
def test_log_runs_are_independent_of_block_length(spark, sample_dir, block_length):
    runs_df = log_runs(read_table(spark, sample_dir, "crawl_iterations"), block_length)
    assert_matches_sql(runs_df, monitoring_sql.LOG_RUNS, sample_dir)


@pytest.mark.parametrize("segment_length", [1, 7])
def test_resume_chains_are_independent_of_segment_length(
    spark, sample_dir, segment_length
):
    chains_df = resume_chains(
        read_table(spark, sample_dir, "crawl_iterations"), segment_length
    )
    assert_matches_sql(chains_df, monitoring_sql.RESUME_CHAINS, sample_dir)


def test_chunk_overlap_is_total_time_concurrent_with_other_workers(spark):
    rng = Random(0)
    chunks = [
        (1, 1, 0, 100),
        (1, 2, 10, 20),
        (1, 2, 40, 50),
        (1, 3, 90, 100),
        (1, 3, 100, 110),
    ]
    chunks += [
        (2, rng.randrange(3), start, start + rng.randrange(-2, 15))
        for start in rng.choices(range(300), k=60)
    ]

    def get_overlap_secs(job_id, worker, start, end):
        other_intervals = [
            range(*times)
            for other_job_id, other_worker, *times in chunks
            if other_job_id == job_id and other_worker != worker
        ]
        return float(
            sum(
                any(second in interval for interval in other_intervals)
                for second in range(start, end)
            )
        )

    rows = [
        (i, *chunk[:2], *[AS_OF + timedelta(seconds=s) for s in chunk[2:]])
        for i, chunk in enumerate(chunks)
    ]
    schema = "iteration_num long, job_id long, process_id long, started_ts timestamp, logged_ts timestamp"
    expected = [
        (chunk[0], i, chunk[1], get_overlap_secs(*chunk))
        for i, chunk in enumerate(chunks)
        if get_overlap_secs(*chunk)
    ]
    assert expected[0] == (1, 0, 1, 30.0)
    assert_rows_equal(find_overlapping_chunks(create_df(spark, rows, schema)), expected)
