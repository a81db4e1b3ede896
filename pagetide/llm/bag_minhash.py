"""Bags of word shingles, their BagMinHash signatures (Ertl, 2018) and their exact overlap.

The similarity of two bags (multisets) is the weighted Jaccard index: the sum of each shingle's
minimum count divided by the sum of each shingle's maximum count.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pagetide.llm.hashing import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    ranks_within,
    mix64,
    word_hashes,
)

_LOW_HALF = np.uint64(2**32 - 1)
_HALF_BITS = np.uint64(32)
_PROCESSES_AT_ONCE = 2**18
# Floating-point tolerance so that a similarity exactly at the threshold still matches.
ROUNDING = 1e-12


class ShingleBag(NamedTuple):
    """The sorted hashes of a text's distinct shingles and their occurrence counts."""

    shingles: np.ndarray
    counts: np.ndarray

    def tokens(self) -> np.ndarray:
        """Return one hash per occurrence, so token set overlap equals multiset overlap."""
        occurrence = ranks_within(self.counts).astype(np.uint64)
        return (np.repeat(self.shingles, self.counts) + mix64(occurrence)).view(
            np.int64
        )


def shingle_bag(text: bytes, shingle_size: int) -> ShingleBag:
    """Count a text's shingles. A text shorter than a shingle has one, or none without words."""
    return ShingleBag(
        *np.unique(ngram_hashes(word_hashes(text), shingle_size), return_counts=True)
    )


def _run_poisson_processes(
    minima: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    widths: np.ndarray,
    limits: np.ndarray,
) -> None:
    """Update signature minima in place with Poisson points until no later point can lower them.

    Each process covers `widths` weight levels and has that rate. Random bits assign each point to
    a level, and the point is accepted if that level's offset is below `limits`. Points are packed
    with the arrival time in the high bits and the id in the low bits, so a single minimum finds
    both. Each iteration draws twice as many points per process.
    """
    size = minima.shape[1]
    last_times = np.zeros(len(seeds), np.float32)
    num_drawn = 0
    while len(seeds):
        steps = np.arange(num_drawn + 1, 2 * num_drawn + 2, dtype=np.uint64)
        bits = mix64(seeds + (steps * GOLDEN_RATIO_64)[:, None])
        uniform = ((bits >> _HALF_BITS).astype(np.float64) + 0.5) / 2**32
        times = last_times + np.cumsum(
            (-np.log(uniform) / widths).astype(np.float32), axis=0
        )
        point_ids = bits & _LOW_HALF
        slots = bag_ids * size + (point_ids * np.uint64(size) >> _HALF_BITS).view(
            np.int64
        )
        points = times.view(np.uint32).astype(np.uint64) << _HALF_BITS | point_ids
        is_accepted = (bits & (widths - np.uint64(1))) < limits
        np.minimum.at(minima.reshape(-1), slots[is_accepted], points[is_accepted])
        max_times = minima.max(axis=1) >> _HALF_BITS
        active = np.flatnonzero(times[-1].view(np.uint32) <= max_times[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        widths = widths[active]
        limits = limits[active]
        last_times = times[-1][active]
        num_drawn = 2 * num_drawn + 1


def compute_signatures(bags: Sequence[ShingleBag], size: int) -> np.ndarray:
    """Return `size` hashes per bag. The collision probability of two bags equals their similarity.

    Every shingle has a hierarchy of Poisson processes over the weight levels 1, 2, 3-4, 5-8 and so
    on, of which a bag uses the levels up to its count. Each point maps to a random signature slot,
    which keeps the earliest point. Most shingles stop after one point, regardless of `size`.
    """
    counts = np.concatenate([bag.counts for bag in bags])
    num_tiers = np.frexp(counts - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(counts)), num_tiers)
    tiers = ranks_within(num_tiers).astype(np.uint64)
    lower_bounds = (np.uint64(1) << tiers) >> np.uint64(1)
    processes = (
        np.repeat(np.arange(len(bags)), [len(bag.counts) for bag in bags])[shingle_idx],
        mix64(np.concatenate([bag.shingles for bag in bags])[shingle_idx] + tiers),
        np.maximum(lower_bounds, np.uint64(1)),
        counts[shingle_idx].astype(np.uint64) - lower_bounds,
    )
    minima = np.full((len(bags), size), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(tiers), _PROCESSES_AT_ONCE):
        _run_poisson_processes(
            minima, *(param[start : start + _PROCESSES_AT_ONCE] for param in processes)
        )
    return minima & _LOW_HALF


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature. Different bands never share a bucket."""
    positions = np.arange(signatures.shape[1], dtype=np.uint64) << _HALF_BITS
    hashes = mix64(signatures | positions).reshape(len(signatures), num_bands, -1)
    return hashes.sum(axis=2, dtype=np.uint64).view(np.int64)


def spanning_edges(
    labels: Sequence[int], tokens: Sequence[np.ndarray], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between labels of token sets whose similarity meets `threshold`.

    Overlaps are computed exactly, after pruning sets that share too few tokens with all other sets
    combined to reach the threshold.
    """
    sizes = np.array([len(token_set) for token_set in tokens])
    _, token_ids, doc_freq = np.unique(
        np.concatenate(tokens), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_shared = doc_freq[token_ids] > 1
    shared_counts = np.bincount(set_ids[is_shared], minlength=len(sizes))
    is_candidate = shared_counts >= np.maximum((threshold - ROUNDING) * sizes, 1)
    token_ids = token_ids[is_shared & is_candidate[set_ids]]
    components = np.array(labels)[is_candidate]
    sizes = sizes[is_candidate]
    offsets = np.concatenate([[0], np.cumsum(shared_counts[is_candidate])])
    token_mask = np.zeros(len(doc_freq), np.int32)
    for i in range(len(sizes) - 1):
        remaining = slice(i + 1, None)
        current_tokens = token_ids[offsets[i] : offsets[i + 1]]
        if (components[remaining] == components[i]).all():
            break
        token_mask[current_tokens] = 1
        matches = token_mask[token_ids[offsets[i + 1] :]]
        token_mask[current_tokens] = 0
        overlaps = np.add.reduceat(
            matches, offsets[i + 1 : -1] - offsets[i + 1], dtype=np.int32
        )
        is_similar = overlaps >= (threshold - ROUNDING) * (
            sizes[i] + sizes[remaining] - overlaps
        )
        to_merge = np.unique(
            components[remaining][is_similar & (components[remaining] != components[i])]
        )
        yield from ((int(components[i]), int(other)) for other in to_merge)
        if len(to_merge):
            components[np.isin(components, to_merge)] = components[i]
