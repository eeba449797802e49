"""Build a k-nearest-neighbour graph by inner product using NN-descent (Dong, Charikar and Li, 2011).

Every node starts with random neighbours. In each iteration, every node is the pivot of a local join that
scores all pairs in its neighbourhood: itself, its neighbours and a sample of its reverse neighbours. Each
node then keeps its top-scoring candidates. Pivots are processed in blocks, so the join sends a vector
to a block only once, regardless of how many of the block's neighbourhoods contain it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    transform,
)

from keystride.functions.numbers import div
from keystride.llm.staging import stage
from keystride.session import add_library_to_worker_path
from keystride.sources.scratch import temporary_directory

_NODE_KEYS = ["shard", "node"]
_NEIGHBOUR_LIST_SCHEMA = (
    "shard long, node int, neighbours array<int>, scores array<double>"
)
_NEIGHBOURHOOD_BATCH_SIZE = 256
# Candidates taken from each neighbourhood for a node that does not yet have a full list of scored neighbours.
_INITIAL_CANDIDATES = 4


def build_graph(
    nodes: DataFrame,
    degree: int,
    block_size: int,
    max_iterations: int,
    tolerance: float,
) -> DataFrame:
    """Add a ``neighbours`` column with each node's neighbours within its shard, nearest first.

    Args:
        nodes: a staged table of ``shard``, ``node`` (0-based within each shard), ``shard_size`` and ``vector``.
        degree: the number of neighbours per node.
        block_size: the number of pivots that a task processes at a time.
        tolerance: stop after an iteration that changes at most this fraction of the edges.
    """
    spark = nodes.sparkSession
    edge_count = degree * nodes.count()
    add_library_to_worker_path(spark)
    random_neighbours = transform(
        sequence(lit(1), lit(degree)),
        lambda i: pmod(F.hash(*_NODE_KEYS, i), "shard_size"),
    )
    graph = nodes.select(
        *_NODE_KEYS,
        random_neighbours.alias("neighbours"),
        array_repeat(lit(-np.inf), degree).alias("scores"),
    )
    with temporary_directory(spark, "descent") as temp_dir:
        for iteration in range(max_iterations):
            candidates = _generate_candidates(
                graph, nodes, degree, block_size
            ).withColumn("is_new", lit(True))
            neighbour_lists = graph.withColumn("is_new", lit(False)).unionByName(
                candidates
            )
            by_block = neighbour_lists.withColumn(
                "block", _block("node", block_size)
            ).groupBy("shard", "block")
            merged = by_block.applyInArrow(
                lambda table: _merge_neighbour_lists(table, degree),
                f"{_NEIGHBOUR_LIST_SCHEMA}, changed long",
            )
            merged = stage(merged, f"{temp_dir}/{iteration}")
            graph = merged.drop("changed")
            if (merged.agg(F.sum("changed")).first()[0] or 0) <= tolerance * edge_count:
                break
        return stage(nodes.join(graph.drop("scores"), _NODE_KEYS))


def _block(node_col: str, block_size: int) -> Column:
    return div(col(node_col), block_size)


def _generate_candidates(
    graph: DataFrame, nodes: DataFrame, degree: int, block_size: int
) -> DataFrame:
    """Join neighbourhood members to their vectors and return the candidates that improve each neighbour list."""
    edges = graph.select("shard", "node", explode("neighbours").alias("pivot"))
    members = edges.union(edges.select("shard", "pivot", "node")).union(
        graph.select("shard", "node", "node")
    )
    # Aggregate to one row per member and block, which also avoids skew from hub nodes.
    block_members = members.groupBy(
        *_NODE_KEYS, _block("pivot", block_size).alias("block")
    )
    block_members = block_members.agg(collect_list("pivot").alias("pivots"))
    worst_scores = graph.select(
        *_NODE_KEYS, coalesce(get("scores", degree - 1), lit(-np.inf)).alias("to_beat")
    )
    with_vectors = block_members.join(
        nodes.select(*_NODE_KEYS, "vector").join(worst_scores, _NODE_KEYS), _NODE_KEYS
    )
    return with_vectors.groupBy("shard", "block").applyInArrow(
        lambda table: _local_join(table, degree), _NEIGHBOUR_LIST_SCHEMA
    )


def _local_join(members: pa.Table, degree: int) -> pa.Table:
    """Score all pairs within each neighbourhood of a block and return the top candidates per node."""
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    vectors = to_matrix(members["vector"])
    worst_scores = members["to_beat"].to_numpy()
    rows, pivots = flatten_lists(members["pivots"])
    neighbourhoods = sample_per_group(pivots - pivots.min(), rows, 2 * degree + 1)

    candidates = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for start in range(0, len(neighbourhoods), _NEIGHBOURHOOD_BATCH_SIZE):
        batch_candidates = _find_improving_pairs(
            neighbourhoods[start : start + _NEIGHBOURHOOD_BATCH_SIZE],
            vectors,
            worst_scores,
        )
        candidates = [
            np.concatenate(pair) for pair in zip(candidates, batch_candidates)
        ]
        if len(candidates[0]) > 2 * degree * len(
            nodes
        ) or start + _NEIGHBOURHOOD_BATCH_SIZE >= len(neighbourhoods):
            candidates = list(
                map(
                    partial(np.take, indices=_top_k_per_group(*candidates, degree)),
                    candidates,
                )
            )
    src, dst, scores = candidates
    return _to_neighbour_lists(members["shard"][0], nodes[src], nodes[dst], scores)


def _find_improving_pairs(
    neighbourhoods: np.ndarray, vectors: np.ndarray, worst_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (member, candidate, score) arrays for the pairs that score higher than the member's worst neighbour."""
    member_vectors = vectors[neighbourhoods]
    width = neighbourhoods.shape[1]
    scores = member_vectors @ member_vectors.transpose(0, 2, 1)
    np.copyto(
        scores,
        -np.inf,
        where=(neighbourhoods < 0)[:, None, :] | np.eye(width, dtype=bool),
    )
    thresholds = np.where(neighbourhoods < 0, np.inf, worst_scores[neighbourhoods])
    if width > _INITIAL_CANDIDATES and (is_unfilled := np.isneginf(thresholds)).any():
        thresholds[is_unfilled] = np.partition(
            scores[is_unfilled], -_INITIAL_CANDIDATES - 1
        )[:, -_INITIAL_CANDIDATES - 1]
    row, member, candidate = np.unravel_index(
        np.flatnonzero(scores > thresholds[:, :, None]), scores.shape
    )
    return (
        neighbourhoods[row, member],
        neighbourhoods[row, candidate],
        scores[row, member, candidate],
    )


def _merge_neighbour_lists(lists: pa.Table, degree: int) -> pa.Table:
    """Merge the current and candidate neighbours of each node in a block, and count the new neighbours."""
    lists = lists.sort_by("is_new")
    rows, dst = flatten_lists(lists["neighbours"])
    src = lists["node"].to_numpy()[rows]
    scores = flatten_lists(lists["scores"])[1]
    top_k = _top_k_per_group(src, dst, scores, degree)
    _, src_indices = np.unique(src[top_k], return_inverse=True)
    changed = np.bincount(src_indices, lists["is_new"].to_numpy()[rows[top_k]]).astype(
        np.int64
    )
    return _to_neighbour_lists(
        lists["shard"][0], src[top_k], dst[top_k], scores[top_k]
    ).append_column("changed", [changed])


def _top_k_per_group(
    group_ids: np.ndarray, values: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each group's top ``count`` distinct values, sorted by group and descending score."""
    _, unique_indices = np.unique(
        group_ids.astype(np.int64) << 32 | values, return_index=True
    )
    sorted_indices = unique_indices[
        np.lexsort((-scores[unique_indices], group_ids[unique_indices]))
    ]
    return sorted_indices[_rank_within_group(group_ids[sorted_indices]) < count]


def _rank_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based rank within its group. ``group_ids`` must be sorted."""
    _, offsets, counts = np.unique(group_ids, return_index=True, return_counts=True)
    return np.arange(len(group_ids)) - np.repeat(offsets, counts)


def _to_neighbour_lists(
    shard: pa.Scalar, src: np.ndarray, dst: np.ndarray, scores: np.ndarray
) -> pa.Table:
    nodes, offsets = np.unique(src, return_index=True)
    to_lists = partial(
        pa.ListArray.from_arrays, np.append(offsets, len(src)).astype(np.int32)
    )
    return pa.table(
        {
            "shard": pa.repeat(shard, len(nodes)),
            "node": nodes,
            "neighbours": to_lists(dst),
            "scores": to_lists(scores),
        }
    )


def sample_per_group(
    group_ids: np.ndarray, values: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct values per group. Row n of the result holds group n, padded with -1."""
    pairs = np.sort(group_ids.astype(np.int64) << 32 | values)
    pairs = np.random.default_rng(len(pairs)).permutation(
        pairs[np.diff(pairs, prepend=-1) > 0]
    )
    pairs = pairs[np.argsort(pairs >> 32, kind="stable")]
    ranks = _rank_within_group(pairs >> 32)
    pairs = pairs[ranks < sample_size]
    ranks = ranks[ranks < sample_size]
    samples = np.full((group_ids.max() + 1, sample_size), -1)
    samples[pairs >> 32, ranks] = pairs & 0xFFFFFFFF
    return samples


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into the parent row index and value of every element."""
    lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
