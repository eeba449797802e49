"""Approximate nearest neighbour search by inner product, using greedy search over NN-descent graphs.

Vectors are hash-partitioned into shards of bounded size, each with its own graph. A task searches one
shard for one block of queries, and the per-shard results are merged. Memory per task and recall therefore
stay constant as the table grows, while each query costs one search per shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    try_divide,
    xxhash64,
)

from keystride.functions.numbers import ceil_div
from keystride.llm.greedy_search import ShardGraph
from keystride.llm.joins import broadcast_or_salted_join
from keystride.llm.nn_descent import to_matrix, build_graph, flatten_lists
from keystride.llm.staging import stage
from keystride.session import add_library_to_worker_path, get_shuffle_partitions

_MIN_BLOCK_QUERIES = 128
_MAX_BLOCK_QUERIES = 32_768

# Builds a shard's search function, which maps a query to the candidate nodes for exact scoring.
_Searcher = Callable[[ShardGraph], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class GraphIndex:
    """An index over the valid rows of a table of ``vec_id`` and ``embedding``.

    A row or query is invalid if its id is null or its vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same length are compared. Duplicate vectors share one node.

    Attributes:
        rows: ``vec_id`` and ``vector`` of the distinct valid rows.
        shards: the ``shard_count`` for each vector ``length``.
        graph: ``shard``, ``node``, ``vector`` and ``neighbours`` of the distinct vectors.
    """

    rows: DataFrame
    shards: DataFrame
    graph: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 20,
        shard_nodes: int = 16_384,
        block_nodes: int = 2048,
        max_passes: int = 8,
        convergence_threshold: float = 0.05,
    ) -> "GraphIndex":
        """Build the graphs for all shards together. The other tuning arguments are passed to ``build_graph``.

        Args:
            shard_nodes: upper bound on the average number of distinct vectors per shard.
        """
        rows = stage(_filter_valid_embeddings(embeddings).distinct())
        vectors = stage(
            rows.select("vector").distinct().withColumn("length", size("vector"))
        )
        shards = stage(
            vectors.groupBy("length").agg(
                ceil_div(count("*"), shard_nodes).alias("shard_count")
            )
        )
        sharded = broadcast_or_salted_join(vectors, shards, "length").select(
            _shard_id(pmod(xxhash64("vector"), "shard_count")),
            "vector",
            F.hash("vector").alias("hash"),
        )
        shard_window = Window.partitionBy("shard")
        nodes = sharded.select(
            "shard",
            (row_number().over(shard_window.orderBy("hash", "vector")) - 1).alias(
                "node"
            ),
            count("*").over(shard_window).cast("int").alias("shard_size"),
            "vector",
        )
        return cls(
            rows,
            shards,
            build_graph(
                stage(nodes), degree, block_nodes, max_passes, convergence_threshold
            ),
        )

    def save(self, folder: str) -> None:
        """Write the index as three Parquet tables."""
        for name, table in vars(self).items():
            table.write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GraphIndex":
        """Load an index written by ``save``."""
        return cls(
            *[
                spark.read.parquet(f"{folder}/{name}")
                for name in cls.__dataclass_fields__
            ]
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        beam: int | None = None,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours for each ``vec_id`` and ``embedding`` row, excluding its own id.

        Returns ``query_id``, ``rank`` (one-based; ties go to the smaller id), ``vec_id`` and ``score``, the
        inner product in double precision. Rows that share an id are deduplicated, keeping the highest score.

        Args:
            target_recall: each shard uses the smallest beam width measured to reach this recall.
            beam: a fixed beam width per shard, overriding ``target_recall``. Wider beams improve recall.
        """

        def build_search_fn(graph: ShardGraph) -> Callable[[np.ndarray], np.ndarray]:
            return partial(
                graph.walk,
                beam=max(beam, k + 1) if beam else graph.beam_for(k + 1, target_recall),
            )

        return self._nearest(queries, k, build_search_fn)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run an exact, brute-force version of ``search`` that scores each block of queries against all rows."""
        return self._nearest(queries, k, lambda graph: partial(graph.scan, count=k + 1))

    def recall(self, queries: DataFrame, k: int, **options) -> float:
        """Return the recall@k of ``search`` for these queries, or 1 if they have no true neighbours."""
        approximate = self.search(queries, k, **options).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined = self.search_exactly(queries, k).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            coalesce(try_divide(count("found"), count("*")), lit(1.0))
        ).first()[0]

    def _nearest(self, queries: DataFrame, k: int, searcher: _Searcher) -> DataFrame:
        spark = queries.sparkSession
        add_library_to_worker_path(spark)
        queries = stage(
            _filter_valid_embeddings(queries)
            .distinct()
            .withColumn("length", size("vector"))
        )
        block_count = self._block_count(queries.count())
        probes = (
            broadcast_or_salted_join(queries, self.shards, "length")
            .withColumn("number", explode(sequence(lit(0), col("shard_count") - 1)))
            .withColumn("block", pmod(F.hash("vec_id"), lit(block_count)))
            .select(_shard_id(col("number")), "block", "vec_id", "vector")
        )
        replicas = self._nodes_with_ids(k).withColumn(
            "block", explode(sequence(lit(0), lit(block_count - 1)))
        )
        cogrouped = probes.groupBy("shard", "block").cogroup(
            replicas.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, searcher),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        distinct = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return distinct.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _block_count(self, query_count: int) -> int:
        """Choose just enough query blocks to fill the cluster and bound task size, as each replicates every shard."""
        shard_count = self.shards.agg(F.sum("shard_count")).first()[0] or 1
        target_blocks = min(
            get_shuffle_partitions(self.rows.sparkSession) // shard_count,
            query_count // _MIN_BLOCK_QUERIES,
        )
        return max(target_blocks, -(-query_count // _MAX_BLOCK_QUERIES), 1)

    def _nodes_with_ids(self, k: int) -> DataFrame:
        """Join each node to its ``k`` + 1 smallest ids. Ties go to smaller ids, so no others can reach the top k."""
        id_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        smallest_ids = self.rows.withColumn("place", id_rank).filter(
            col("place") <= k + 1
        )
        return self.graph.join(
            smallest_ids.groupBy("vector").agg(collect_list("vec_id").alias("ids")),
            "vector",
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _shard_id(shard_index: Column) -> Column:
    return (shiftleft(col("length").cast("long"), 32) + shard_index).alias("shard")


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, searcher: _Searcher
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("node").combine_chunks()
        vectors = to_matrix(shard["vector"])
        search = searcher(ShardGraph(vectors, *flatten_lists(shard["neighbours"])))
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), to_matrix(queries["vector"])
        ):
            nodes = search(query)
            # Sum sequentially so that a score does not depend on the machine or on the other candidate nodes.
            scores = np.cumsum(vectors[nodes] * query, axis=1)[:, -1]
            parent_indices, ids = flatten_lists(shard["ids"].take(nodes))
            sort_order = np.lexsort((ids, -scores[parent_indices]))
            top_indices = sort_order[
                np.sort(np.unique(ids[sort_order], return_index=True)[1])
            ]
            top_indices = top_indices[ids[top_indices] != query_id][:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[parent_indices[top_indices]],
                )
            )
    return pa.table(
        [np.concatenate(values) for values in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )
