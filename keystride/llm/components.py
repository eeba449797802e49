"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count, cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from keystride.llm.joins import salted_join
from keystride.llm.staging import stage
from keystride.sources.scratch import temporary_directory


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the graph to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with integer columns ``high`` and ``low``, where ``high > low``. The edge count
    never increases, the number of iterations is logarithmic in the size of the largest component, and no
    single task collects all the edges of a high-degree node.
    """
    with temporary_directory(links.sparkSession, "links") as temp_dir:
        paths = (f"{temp_dir}/{iteration}" for iteration in count())
        steps = cycle([_large_star, _small_star])
        links = stage(links.distinct(), next(paths))
        while not _is_star_forest(links):
            links = stage(next(steps)(links).distinct(), next(paths))
        return stage(links.select(col("high").alias("node"), col("low").alias("root")))


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its component's smallest node, as (high, low) arrays."""
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(node_count))
    return non_roots, roots[non_roots]


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in [("high", "low"), ("low", "high")]
    ]
    return links.select(inline(array(*directed_edges)))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return (
        node_stats.filter((col("least") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    min_neighbours = links.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = salted_join(
        links.withColumnRenamed("low", "node"), min_neighbours, "node", "left"
    )
    return joined.select("high", coalesce("least", "node").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(
        links, links.groupBy("high").agg(F.min("low").alias("least")), "high"
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))
