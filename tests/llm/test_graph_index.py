from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from keystride.llm import queries
from keystride.llm.graph_index import GraphIndex
from keystride.llm.greedy_search import ShardGraph
from tests.llm.corpus import read_sample_rows
from tests.support import assert_rows_equal, create_df, collect_rows

SCHEMA = (
    "vec_id long, embedding array<double>, shard string, score string, vector string"
)


def brute_force_top_k(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], float)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        )


def recall(actual, expected):
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_search_handles_invalid_rows_and_duplicate_vectors(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, -3.0]),
        (3, [5.0, 5.0]),
        *[(i, [2.0, 1.0]) for i in range(10, 60)],
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [np.nan, 1.0]),
        (9, [np.inf, 1.0]),
    ]
    embeddings = create_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *invalid_rows,
            (None, [9.0, 9.0]),
            (70, [9.0, 9.0, 9.0]),
        ],
        SCHEMA,
    )
    GraphIndex.build(embeddings).save(str(tmp_path))
    actual = GraphIndex.load(spark, str(tmp_path)).search(embeddings, k=4)
    assert_rows_equal(
        actual, brute_force_top_k(valid_rows, [vec_id for vec_id, _ in valid_rows], 4)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k(spark, count):
    rows = [(i, [i + 1.0, -1.0]) for i in range(count)]
    embeddings = create_df(spark, rows, SCHEMA)
    assert_rows_equal(
        GraphIndex.build(embeddings).search(embeddings, k=20),
        brute_force_top_k(rows, range(count), 20),
    )


def test_nn_descent_and_search_have_high_recall_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(3000, 8)) * rng.uniform(0.5, 2, (3000, 1))).tolist()
        )
    )
    embeddings = create_df(spark, rows, SCHEMA)
    index = GraphIndex.build(embeddings, degree=12, shard_nodes=1500, block_nodes=400)

    shards = defaultdict(list)
    for shard, *node in collect_rows(
        index.graph.select("shard", "node", "vector", "neighbours")
    ):
        shards[shard].append(node)
    assert len(shards) == 2 and sum(map(len, shards.values())) == 3000
    for nodes in shards.values():
        edges = [
            (node, 0, neighbour, 0)
            for node, _, neighbours in nodes
            for neighbour in neighbours
        ]
        assert (
            recall(
                edges,
                list(brute_force_top_k([node[:2] for node in nodes], range(100), 12)),
            )
            > 0.8
        )

    query_df = embeddings.filter(col("vec_id") % 20 == 0)
    expected = list(brute_force_top_k(rows, range(0, 3000, 20), 10))
    assert_rows_equal(index.search_exactly(query_df, 10), expected)
    assert (
        index.recall(query_df, 10, beam=32)
        == recall(collect_rows(index.search(query_df, 10, beam=32)), expected)
        >= 0.95
    )


def test_nearest_neighbours_query_has_high_recall_and_exact_scores(
    spark, large_dir, production_settings
):
    rows = read_sample_rows(large_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force_top_k(rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20)
    )
    actual = collect_rows(queries.find_nearest_neighbours(spark, large_dir))
    vectors = dict(rows)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert all(
        score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]), abs=1e-14)
        for query_id, _, vec_id, score in actual
    )


def test_beam_width_adapts_to_data_to_meet_target_recall():
    rng, beam_widths = np.random.default_rng(0), {}
    for dim in (6, 64):
        vectors = rng.normal(size=(4000, dim))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
        graph = ShardGraph(vectors, np.repeat(np.arange(4000), 10), neighbours.ravel())
        beam_widths[dim] = graph.beam_for(10, 0.97)
        query_vectors = rng.normal(size=(200, dim))
        assert (
            np.mean(
                [
                    np.isin(graph.scan(query, 10), graph.walk(query, beam_widths[dim]))
                    for query in query_vectors
                ]
            )
            > 0.93
        )
    assert 4 * beam_widths[6] < beam_widths[64] < 1000
