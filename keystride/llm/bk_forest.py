"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored together in flat arrays."""

from typing import NamedTuple

import numpy as np

# Hamming distances range from 0 to 64.
_NUM_DISTANCES = 65


class BkForest(NamedTuple):
    """A forest with one BK-tree per bucket. Nodes are numbered in level order, so a node's children are contiguous.

    Attributes:
        buckets: each node's bucket. Roots come first, sorted by bucket.
        prints: each node's fingerprint.
        edges: each node's edge key, sorted ascending: -1 for a root, otherwise 65 * parent index + distance to parent.
    """

    buckets: np.ndarray
    prints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BkForest":
        """Build the forest one level at a time.

        The first fingerprint at a given distance from a node becomes its child, and the rest go in that child's subtree.
        """
        nodes = np.empty(len(fingerprints), np.int64)
        edges = np.full(len(fingerprints), -1)
        pending = np.arange(len(fingerprints))
        slots = buckets
        num_inserted = 0
        while len(pending):
            unique_slots, first_indices, slot_indices = np.unique(
                slots, return_index=True, return_inverse=True
            )
            nodes[num_inserted : num_inserted + len(unique_slots)] = pending[
                first_indices
            ]
            if num_inserted:
                edges[num_inserted : num_inserted + len(unique_slots)] = unique_slots
            pending = np.delete(pending, first_indices)
            parents = np.delete(slot_indices, first_indices) + num_inserted
            slots = parents * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[nodes[parents]]
            )
            num_inserted += len(unique_slots)
        return cls(buckets[nodes], fingerprints[nodes], edges)

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node index arrays of all matches within ``radius`` in each query's bucket.

        From a node at distance d, only the edges from d - radius to d + radius can lead to a match.
        """
        root_buckets = self.buckets[self.edges < 0]
        query_indices = np.flatnonzero(np.isin(buckets, root_buckets))
        nodes = np.searchsorted(root_buckets, buckets[query_indices])
        matches = [np.empty((2, 0), np.int64)]
        while len(query_indices):
            distances = hamming_distance(
                fingerprints[query_indices], self.prints[nodes]
            )
            matches.append(np.stack([query_indices, nodes])[:, distances <= radius])
            min_edges = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_edges = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_edges)
            counts = np.searchsorted(self.edges, max_edges, side="right") - starts
            query_indices = np.repeat(query_indices, counts)
            nodes = np.arange(len(query_indices)) + np.repeat(
                starts - (np.cumsum(counts) - counts), counts
            )
        return tuple(np.concatenate(matches, axis=1))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
