"""LSH forest (Bawa, Condie and Ganesan, 2005) over the vectors of one shard.

Each tree hashes every vector to 64 bits, one for its side of each of 64 random hyperplanes, and
stores the hashes in a sorted array. Vectors that share a hash prefix with a query then form a
contiguous range, which binary search can find for any prefix length.
"""

from bisect import bisect_left

import numpy as np

HASH_BITS = 64
# Mask of the bits after the prefix, for each prefix length from 0 to 64.
_SUFFIX_MASKS = np.array(
    [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)
_QUERY_BATCH_SIZE = 128
_MIN_CANDIDATES_PER_NEIGHBOUR = 8
# Counting a prefix match is far cheaper than computing a distance, so collect many per candidate.
_MATCHES_PER_CANDIDATE = 8


class PrefixForest:
    """Index over double-precision `vectors`. Returns row indices, breaking ties by lowest index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self._vectors = vectors
        self._centre = vectors.mean(axis=0)
        self._random = np.random.default_rng(seed)
        shape = trees, vectors.shape[1], HASH_BITS
        self._planes = self._random.standard_normal(shape, np.float32)
        # Offset the hyperplanes: if all passed through the centroid, they would capture only angle.
        anchors = vectors[self._random.integers(len(vectors), size=(trees, HASH_BITS))]
        offsets = np.einsum("tdb,tbd->tb", self._planes, anchors - self._centre)
        self._shifts = offsets * np.linspace(0, 1, HASH_BITS)
        hashes = self._hash_strings(vectors)
        self._rows = np.argsort(hashes, axis=1).astype(np.int32)
        self._strings = np.take_along_axis(hashes, self._rows, axis=1)

    def _hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self._centre
        packed = [
            np.packbits(centred @ planes > offsets, axis=1).view(">u8")[:, 0]
            for planes, offsets in zip(self._planes, self._shifts)
        ]
        return np.array(packed, np.uint64)

    def _descend(self, queries: np.ndarray):
        """Yield the start and end offsets of each query's matches, by tree and prefix length."""
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_hashes = self._hash_strings(
                queries[offset : offset + _QUERY_BATCH_SIZE]
            )[:, :, None]
            tree_queries = list(zip(self._strings, query_hashes))
            starts = [
                tree.searchsorted(hashes & ~_SUFFIX_MASKS, "left")
                for tree, hashes in tree_queries
            ]
            ends = [
                tree.searchsorted(hashes | _SUFFIX_MASKS, "right")
                for tree, hashes in tree_queries
            ]
            yield from zip(np.stack(starts, axis=1), np.stack(ends, axis=1))

    def _ascend(self, starts: np.ndarray, ends: np.ndarray, budget: int) -> np.ndarray:
        """Select the top `budget` candidates by shortening the prefix in all trees synchronously.

        Stops at the first prefix length with enough matches. Rows that match in more trees, and on
        longer prefixes, rank first.
        """
        num_vectors = len(self._vectors)
        votes = np.zeros(num_vectors, np.int64)
        tree_starts = np.arange(len(starts)) * num_vectors
        match_counts = (ends - starts).sum(axis=0)
        for depth in np.flatnonzero(match_counts > np.append(match_counts[1:], 0))[
            ::-1
        ]:
            lengths = ends[:, depth] - starts[:, depth]
            offsets = tree_starts + starts[:, depth] - (np.cumsum(lengths) - lengths)
            flat_indices = np.repeat(offsets, lengths) + np.arange(match_counts[depth])
            votes += np.bincount(self._rows.take(flat_indices), minlength=num_vectors)
            has_enough_matches = match_counts[depth] >= _MATCHES_PER_CANDIDATE * budget
            if has_enough_matches and np.count_nonzero(votes) >= budget:
                break
        candidates = np.flatnonzero(votes)
        return candidates[np.argsort(-votes[candidates], kind="stable")[:budget]]

    def _nearest(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(np.square(self._vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort([candidates, distances])[:k]
        return candidates[top_k], distances[top_k]

    def budget_for(self, k: int, recall: float, probes: int) -> int:
        """Estimate the number of candidates per query needed to reach the target `recall` at `k`.

        Calibrated on at most `probes` of the indexed vectors. Clustered data needs few candidates
        and unclustered data many, so no fixed budget suits both.
        """
        num_vectors = len(self._vectors)
        probe_rows = self._random.permutation(num_vectors)[:probes]
        ranges = list(self._descend(self._vectors[probe_rows]))
        ground_truth = [
            self._nearest(
                self._vectors[row], np.delete(np.arange(num_vectors), row), k
            )[0]
            for row in probe_rows
        ]

        def meets_recall(budget: int) -> bool:
            hits = [
                np.isin(rows, self._ascend(*bounds, budget))
                for rows, bounds in zip(ground_truth, ranges)
            ]
            return sum(map(np.sum, hits)) >= recall * sum(map(len, ground_truth))

        min_budget = _MIN_CANDIDATES_PER_NEIGHBOUR * k
        budgets = np.unique(
            np.ceil(np.geomspace(min_budget, max(min_budget, num_vectors), 31)).astype(
                int
            )
        )
        return int(budgets[bisect_left(budgets[:-1], True, key=meets_recall)])

    def search(self, queries: np.ndarray, k: int, budget: int):
        """Yield the row indices and exact distances of each query's `k` nearest candidates."""
        for query, ranges in zip(queries, self._descend(queries)):
            yield self._nearest(query, self._ascend(*ranges, max(budget, k)), k)
