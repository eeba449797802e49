"""Tests for ranking, distributed scans and salted joins: correctness and load balancing under key skew."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from keystride.functions.numbers import LONG_MAX, LONG_MIN
from keystride.functions.tuples import SortKey
from keystride.operators.keys import next_page
from keystride.plans.buckets import (
    BUCKET_COL,
    MIN_BUCKET_ROWS_CONF,
    UNSPLIT_BUCKET,
    RangeBuckets,
    sample_distinct,
)
from keystride.plans.joins import hot_key_hashes, lookup_join
from keystride.plans.ranking import RANK_COL, Ranking
from keystride.plans.scan import OrderedScan, preceding_max, running_count, running_sum
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_rows_equal,
    create_df,
    get_query_plan,
    collect_rows,
    override_conf,
)

VALUES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "binary": [b"", b"\0", b"\xff", b"\xff\0"],
    "boolean": [False, True],
    "bigint": [LONG_MIN, -1, 0, LONG_MAX],
    "decimal(5,2)": [Decimal("-1.50"), Decimal("0.01")],
    "double": [float("-inf"), -0.0, 0.0, 1.5, float("inf"), float("nan")],
    "date": [date(1969, 1, 1), date(2025, 1, 1)],
    "timestamp": [
        datetime(1969, 1, 1, tzinfo=UTC),
        datetime(1969, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
    ],
    "timestamp_ntz": [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 10)],
}


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows have key 0, a sixth have a null key, and the rest are spread evenly."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 997 + 1)
    return spark.range(0, 30_000, numPartitions=4).select(
        "id", key.alias("key"), (xxhash64("id") % 9).alias("v")
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_scan_matches_window_functions(skewed, groups):
    is_reset = col("id") % 7001 == 0
    aggregates = {
        "total": running_sum(col("v")),
        "positives": running_count(col("v") > 0),
        "previous": preceding_max(col("id")),
        "since_reset": running_sum(col("v"), is_reset),
    }
    window = Window.partitionBy(*groups).orderBy("id")
    expected_df = skewed.withColumn("stretch", count_if(is_reset).over(window)).select(
        *skewed.columns,
        F.sum("v").over(window),
        count_if(col("v") > 0).over(window),
        lag("id").over(window),
        F.sum("v").over(Window.partitionBy(*groups, "stretch").orderBy("id")),
    )
    assert_rows_equal(
        OrderedScan(skewed, ["id"], groups).run(skewed, aggregates),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_scan_reuses_shuffle_for_windows_and_totals(skewed, groups):
    result_df = OrderedScan(skewed, ["id"], groups).run(
        skewed, {"total": running_sum(col("v"), col("v") == 0)}
    )
    plan = get_query_plan(result_df, "simple")
    assert plan.count("Range (") == 1 and plan.count("ReusedExchange") == 1


def test_scan_is_correct_with_boundaries_sampled_from_other_data(skewed):
    sparse_df = skewed.filter((col("id") < 30) | (col("id") > 29_970))
    expected = collect_rows(
        sparse_df.withColumn(
            "n", row_number().over(Window.partitionBy("key").orderBy("id"))
        )
    )
    for reference_df in (skewed, skewed.limit(0), skewed.withColumn("id", -col("id"))):
        assert_rows_equal(
            OrderedScan(reference_df, ["id"], ["key"]).number(sparse_df, "n"), expected
        )


@pytest.mark.parametrize("data_type", VALUES_BY_TYPE)
def test_ranking_and_scan_match_row_number_for_each_data_type(spark, data_type):
    df = create_df(
        spark,
        enumerate([None, *VALUES_BY_TYPE[data_type]] * 3),
        f"id int, `odd.name` {data_type}",
    )
    for descending in (True, False):
        sort_keys = [SortKey("odd.name", descending), SortKey("id")]
        expected = collect_rows(
            df.select(
                "id",
                row_number().over(Window.orderBy(*[key.order() for key in sort_keys])),
            )
        )
        assert_rows_equal(
            Ranking(df, sort_keys).rows().select("id", RANK_COL), expected
        )
    assert_rows_equal(
        OrderedScan(df, ["odd.name", "id"]).number(df, "n").select("id", "n"), expected
    )


@pytest.mark.parametrize("rows_per_file", ["0", "700"])
def test_ranking_prunes_files_outside_requested_ranges(
    spark, skewed, tmp_path, rows_per_file
):
    conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.files.maxRecordsPerFile": rows_per_file,
    }
    with override_conf(spark, conf):
        ranking = Ranking(
            skewed,
            ["key", "id"],
            str(tmp_path / "sorted rows"),
            tally=[col("id"), lit(None)],
        )
    assert (ranking.count, ranking.totals) == (30_000, [sum(range(30_000)), 0])

    numbered_df = skewed.select(
        "id", row_number().over(Window.orderBy("key", "id")).alias("n")
    )
    subset_df = ranking.rows(
        [(1, 1), (9_000, 13_000), (29_999, 40_000), (50_000, 50_001)]
    )
    assert_rows_equal(
        subset_df.select("id", RANK_COL),
        collect_rows(
            numbered_df.filter("n = 1 OR n BETWEEN 9000 AND 13000 OR n >= 29999")
        ),
    )
    assert len(subset_df.inputFiles()) <= len(ranking.rows().inputFiles()) / 2
    assert (
        ranking.rows([]).isEmpty()
        and Ranking(skewed.limit(0), ["id"]).rows([(1, 5)]).isEmpty()
    )


@pytest.mark.parametrize(("min_rows", "bucket_count"), [("10000", 3), ("20000", 1)])
def test_min_bucket_rows_limits_bucket_count(spark, skewed, min_rows, bucket_count):
    with override_conf(spark, {MIN_BUCKET_ROWS_CONF: min_rows}):
        buckets = RangeBuckets.sample(skewed, ["id"])
        scan = OrderedScan(skewed, ["id"])
    assert buckets.assign(skewed).select(BUCKET_COL).distinct().count() == bucket_count
    assert scan.number(skewed, "n").filter("n = id + 1").count() == 30_000


def test_only_skewed_groups_are_split_into_buckets(spark, skewed):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        buckets = RangeBuckets.sample(skewed, ["id"], ["key"])
    bucket_sizes = collect_rows(
        buckets.assign(skewed).groupBy("key", BUCKET_COL).count()
    )
    assert max(size for _, _, size in bucket_sizes) < 30_000 / 16
    assert {key for key, bucket, _ in bucket_sizes if bucket != UNSPLIT_BUCKET} == {
        0,
        None,
    }


def test_bucket_search_codegen_stays_below_jit_size_limit(
    spark, skewed, production_settings
):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "300"}):
        buckets = RangeBuckets.sample(skewed, ["v", "id"], ["key"])
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_query_plan(buckets.assign(skewed), "codegen"),
        )
    assert 0 < max(map(int, method_sizes)) < 4000


def test_sample_distinct_ignores_duplicates(spark):
    keys_df = spark.range(5000)
    duplicated_df = keys_df.union(spark.range(20_000).select(col("id") % 2))
    sample = collect_rows(sample_distinct(keys_df, ["id"], one_in=50))
    assert_rows_equal(sample_distinct(duplicated_df, ["id"], one_in=50), sample)
    assert 70 < len(sample) < 130


@pytest.mark.parametrize("after", [0, 99_990])
def test_next_page_is_complete_with_or_without_sampled_bound(spark, after):
    keys_df = spark.range(100_000).union(spark.range(50_000).select(lit(after + 1)))
    page_df = next_page(keys_df, ["id"], 5, after=(after,))
    assert_rows_equal(
        page_df, [(rank, after + rank, rank == 5) for rank in range(1, 6)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, without_broadcasts, how):
    lookup_df = create_df(
        spark,
        [(0, "hot"), (0, "twice"), (5, "cold"), (None, "null")],
        "key int, label string",
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(salted_df)
    assert_rows_equal(salted_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_salting_spreads_identical_hot_key_rows_across_partitions(
    spark, without_broadcasts
):
    duplicates_df = spark.range(0, 20_000, numPartitions=16).select(
        (col("id") % 1).alias("key")
    )
    with override_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(duplicates_df, spark.range(100).toDF("key"), ["key"])
        partition_sizes = collect_rows(joined_df.groupBy(spark_partition_id()).count())
    assert max(size for _, size in partition_sizes) <= 20_000 / 4


def test_uniform_keys_are_not_salted_and_full_join_is_rejected(spark):
    assert (
        hot_key_hashes(spark.range(50_000), ["id"])
        == hot_key_hashes(spark.range(0), ["id"])
        == []
    )
    with pytest.raises(ValueError, match="full join"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")
