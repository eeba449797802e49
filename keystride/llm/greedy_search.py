"""Greedy maximum inner product search over the neighbour graph of one shard."""

import math

import numpy as np

from keystride.llm.nn_descent import sample_per_group

_EXPANSION_BATCH_SIZE = 16
_TRIAL_NODES = 64
_BEAM_GROWTH = 1.4
# Relative tolerance for scores that may differ only because of floating-point summation order.
_FLOAT_TOLERANCE = 1e-9


class ShardGraph:
    """The vectors of one shard, with edges from ``sources`` to ``targets``.

    Each node links to its neighbours, a sample of its reverse neighbours, and the next node, which keeps
    the graph connected. Nodes are numbered in hash order, so the first nodes form a pseudorandom sample.
    """

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        all_nodes = np.arange(len(vectors))
        degree = np.bincount(sources).max()
        reverse_links = sample_per_group(
            np.append(targets, all_nodes), np.append(sources, all_nodes), 2 * degree
        )
        self._vectors = vectors
        self._links = np.column_stack(
            [
                sample_per_group(sources, targets, degree),
                reverse_links,
                np.roll(all_nodes, -1),
            ]
        )

    def walk(self, query: np.ndarray, beam: int, without: int = -1) -> np.ndarray:
        """Run a beam search from the first nodes until the top ``beam`` nodes have all been expanded."""
        # The extra flag at the end covers the -1 padding in the adjacency lists.
        is_visited = np.zeros(len(self._vectors) + 1, bool)
        is_expanded = np.zeros(len(self._vectors), bool)
        is_visited[[-1, without]] = True
        nodes = np.empty(0, np.int64)
        scores = np.empty(0)
        new_nodes = np.flatnonzero(~is_visited[:beam])
        while True:
            is_visited[new_nodes] = True
            nodes = np.concatenate([nodes, new_nodes])
            scores = np.concatenate([scores, self._vectors[new_nodes] @ query])
            top_indices = np.argsort(-scores)[:beam]
            nodes = nodes[top_indices]
            scores = scores[top_indices]
            frontier = nodes[~is_expanded[nodes]][:_EXPANSION_BATCH_SIZE]
            if not len(frontier):
                return nodes
            is_expanded[frontier] = True
            neighbours = self._links[frontier].ravel()
            neighbours = np.sort(neighbours[~is_visited[neighbours]])
            new_nodes = np.concatenate(
                [neighbours[:1], neighbours[1:][neighbours[1:] > neighbours[:-1]]]
            )

    def scan(self, query: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` nodes by brute force, including ties at the cutoff."""
        scores = self._vectors @ query
        cutoff = np.partition(scores, -min(count, len(scores)))[
            -min(count, len(scores))
        ]
        return np.flatnonzero(
            (scores >= cutoff) | np.isclose(scores, cutoff, _FLOAT_TOLERANCE, 0)
        )

    def beam_for(self, count: int, target_recall: float) -> int:
        """Estimate the smallest beam width that reaches ``target_recall`` for the top ``count`` nodes.

        Recall is measured against brute force on a sample of nodes, each excluded from its own search.
        """
        beam, trials = 2 * count, list(enumerate(self._vectors[:_TRIAL_NODES]))
        ground_truth = [
            np.setdiff1d(self.scan(query, count + 1), node) for node, query in trials
        ]
        while beam < len(self._vectors):
            results = [self.walk(query, beam, without=node) for node, query in trials]
            hits = [
                min(np.isin(expected, actual).sum(), count)
                for expected, actual in zip(ground_truth, results)
            ]
            if np.mean(hits) >= target_recall * count:
                break
            beam = math.ceil(beam * _BEAM_GROWTH)
        return beam
