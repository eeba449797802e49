import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_distinct, floor, lit, xxhash64

from keystride.llm import queries
from keystride.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows


def validate_and_get_shard_sizes(sharded_df) -> dict[int, int]:
    """Assert that slots are contiguous and ordered by the hash of ID and text, then return each shard's size in bytes."""
    shards = defaultdict(list)
    sort_key = xxhash64(lit("slot"), "doc_id", "text").alias("order")
    for row in (
        sharded_df.select(sort_key, "size", "shard", "slot").orderBy("slot").collect()
    ):
        shards[row.shard].append(row)
    for rows in shards.values():
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert rows == sorted(rows, key=lambda row: row.order % 2**64)
    return {shard: sum(row.size for row in rows) for shard, rows in shards.items()}


def test_all_edge_case_docs_are_assigned_to_shards(odd_docs):
    sharded_df = assign_shards(odd_docs, 5)
    assert sharded_df.columns == odd_docs.columns and set(
        validate_and_get_shard_sizes(sharded_df)
    ) <= set(range(5))
    expected = [
        (*row, len((row.text or "").encode()) + 16, "extra") for row in EDGE_CASE_DOCS
    ]
    assert_rows_equal(sharded_df.select(*Doc._fields, "size", "node"), expected)


def test_shards_with_many_duplicates_are_balanced_and_independent_of_partitioning(
    spark,
):
    rows = [
        Doc(
            i,
            generate_text(5 + i % 20, i) if i % 2 else generate_text(30, 0),
            "de" if i % 5 else "fr",
        )
        for i in range(2000)
    ]
    sharded_df = assign_shards(documents(spark, rows), 7, keep=["doc_id", "text"])
    sizes = validate_and_get_shard_sizes(sharded_df)
    assert len(sizes) == 7 and max(sizes.values()) < 1.02 * min(sizes.values())
    reordered_df = documents(spark, rows[::-1]).repartition(5)
    assert_rows_equal(
        assign_shards(reordered_df, 7, keep=["doc_id", "text"]),
        collect_rows(sharded_df),
    )


@pytest.mark.parametrize("hot_id", [None, 0])
def test_rows_with_same_id_are_distributed_across_slots(spark, hot_id):
    sharded_df = assign_shards(
        documents(
            spark, [(i if i % 3 else hot_id, generate_text(5, i)) for i in range(600)]
        ),
        1,
    )
    assert list(validate_and_get_shard_sizes(sharded_df)) == [0]
    assert {
        row.slot // 60 for row in sharded_df.collect() if row.doc_id == hot_id
    } == set(range(10))


def test_splits_on_widest_dimension(spark, tmp_path):
    x = col("doc_id") % 16
    y = floor(col("doc_id") / 16) * 1000
    constant = lit(float("nan"))
    docs = documents(spark, [(i, "") for i in range(256)])
    write_shards(
        assign_shards(docs, target_bytes=16 * 16, dimensions=[constant, x, y]),
        str(tmp_path / "shards"),
    )
    distinct_counts = (
        spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard")
        .agg(count_distinct(x), count_distinct(y))
    )
    assert_rows_equal(distinct_counts, [(shard, 4, 4) for shard in range(16)])


def test_empty_input_single_shard_and_invalid_arguments(spark, no_docs):
    assert (
        assign_shards(no_docs, 4).isEmpty()
        and assign_shards(no_docs, target_bytes=9).isEmpty()
    )
    assert validate_and_get_shard_sizes(
        assign_shards(documents(spark, [(1, "a"), (2, None)]), 1)
    ) == {0: 33}
    for kwargs in [{}, {"shard_count": 0}, {"shard_count": 2, "target_bytes": 9}]:
        with pytest.raises(ValueError, match="either"):
            assign_shards(no_docs, **kwargs)


def test_shard_placement_query_produces_forty_balanced_shards(
    spark, large_dir, production_settings
):
    sharded_df = queries.compute_shard_placement(spark, large_dir)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(large_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    joined_df = sharded_df.join(
        queries.read_corpus_table(spark, large_dir, "documents"), "doc_id"
    )
    sizes = validate_and_get_shard_sizes(joined_df)
    max_text_bytes = max(len(text) for _, text in texts)
    assert set(sizes) == set(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max_text_bytes
        for size in sizes.values()
    )
