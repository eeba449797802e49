"""Tests that crawls and purges sample for hot keys only when needed and salt the hot keys they find."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from keystride.crawl.crawler import Crawler
from keystride.crawl.jobs import Job, register
from keystride.crawl.plan import Crowding
from keystride.crawl.repairs import LoggedChunks
from keystride.plans.joins import hot_key_hashes
from tests.support import assert_rows_equal, create_df, get_query_plan, collect_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def samples(spark, monkeypatch) -> list[DataFrame]:
    """Spy on ``DataFrame.sample`` and return a list that records each DataFrame it is called on."""
    df_class, sampled_dfs = type(spark.range(0)), []
    original_sample = df_class.sample

    def sample_spy(df, *args, **kwargs):
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", sample_spy)
    return sampled_dfs


def create_skewed_ids(
    spark, duplicate_id: int | None, duplicate_count: int
) -> DataFrame:
    """Return the IDs 0 to 9 and a null, plus ``duplicate_count`` extra rows of ``duplicate_id``."""
    unique_df = create_df(spark, [(key,) for key in [*range(10), None]], "id long")
    return unique_df.union(
        spark.range(duplicate_count).select(lit(duplicate_id).cast("long"))
    )


@pytest.mark.parametrize(
    ("copied_id", "copies", "is_hot"),
    [(7, 2, False), (None, 5000, False), (7, 5000, True)],
)
def test_crawl_samples_source_only_when_hot_key_exists(
    spark, store, samples, copied_id, copies, is_hot
):
    counts = {}

    def count_rows(wave):
        df = wave.rows()
        assert ("_salt" in get_query_plan(df)) == is_hot
        counts.update(collect_rows(df.groupBy("id").count()))

    register(store, Job("count", "ids", ["id"], "count", chunk_size=4))
    report = Crawler(
        store,
        {"count": count_rows},
        {"ids": create_skewed_ids(spark, copied_id, copies)},
    ).run("count")
    assert counts | {None: report.null_key_rows} == dict.fromkeys(
        [*range(10), None], 1
    ) | {copied_id: 1 + copies}
    assert len(samples) == is_hot


def test_purge_reuses_sample_across_passes(spark, store, samples, monkeypatch):
    table = store.table("live", "id long", ["id"])
    plans = []
    table.append(create_skewed_ids(spark, 7, 5000))
    table.delete(create_df(spark, [(key,) for key in [*range(7), 0, None]], "id long"))
    original_read = table.read

    def read_spy(**kwargs):
        df = original_read(**kwargs)
        plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(table, "read", read_spy)
    table.purge(passes=3)
    assert_rows_equal(
        original_read().groupBy("id").count(), [(7, 5001), (8, 1), (9, 1), (None, 1)]
    )
    assert len(samples) == 1 and ["_salt" in plan for plan in plans] == [True] * 3

    table.delete(create_df(spark, [(7,)], "id long"))
    table.purge(passes=3)
    assert_rows_equal(original_read(), [(8,), (9,), (None,)])
    assert len(samples) == 2


def test_multi_pass_purge_handles_empty_table(spark, store):
    table = store.table("live", "id long", ["id"])
    table.append(spark.range(0))
    table.delete(spark.range(3))
    assert table.purge(passes=3) == [] and table.read().isEmpty()


def test_hot_key_threshold_is_relative_to_rows_per_pass(spark):
    skewed_df = spark.range(100_000).select(
        when(col("id") % 100 < 15, 0).otherwise(col("id")).alias("id")
    )
    assert [len(hot_key_hashes(skewed_df, ["id"], passes)) for passes in (1, 3)] == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("ranges", "expected"),
    [
        ([], (False, False)),
        ([(1, 200)] * 1001, (True, False)),
        ([(5, 5)] * 1001, (True, True)),
    ],
    ids=["no_ranges", "one_block", "one_key"],
)
def test_skew_detection_distinguishes_hot_blocks_from_hot_keys(spark, ranges, expected):
    assert (
        Crowding.of(create_df(spark, ranges, "first_rank long, last_rank long"))
        == expected
    )


@pytest.mark.parametrize(
    "crowd", [range(0), range(10, 5010)], ids=["one_job", "many_jobs_on_one_key"]
)
def test_outdated_keys_samples_processed_keys_only_when_many_jobs_share_a_key(
    spark, samples, crowd
):
    arrivals = [(1, 15), (1, 15), (2, 5), (2, 35), (3, 25), (4, None), (None, 99)]
    chunks = [(1, 1, None, "[1]", 10), (1, 2, 1, "[4]", 30), (1, 3, 1, "[4]", 20)]
    log_df = create_df(
        spark,
        chunks + [(job_id, 1, None, "[1]", 10) for job_id in crowd],
        "job_id long, iteration_num long, resume_iteration_num long, chunk_last_tuple string, fetched_ts long",
    )
    jobs_df = create_df(
        spark,
        [(job_id, "app", "ids", '["id"]', None) for job_id in [1, *crowd]],
        "job_id long, workset_schema string, workset_table string, ordinal_columns string, boundary_start_tuple string",
    )
    logged_chunks = LoggedChunks(
        create_df(spark, arrivals, "id long, arrived long"),
        "app.ids",
        ["id"],
        jobs_df,
        log_df,
    )
    outdated_df = logged_chunks.outdated_keys("arrived")
    assert_rows_equal(
        outdated_df,
        [(1, 2, 2, "changed"), *[(job_id, 1, 1, "new") for job_id in [1, *crowd]]],
    )
    assert ("_salt" in get_query_plan(outdated_df)) == bool(crowd)
    # The first two sample() calls are on the log.
    assert len(samples) == (4 if crowd else 2)
