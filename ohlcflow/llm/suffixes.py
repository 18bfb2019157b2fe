"""Equal substrings of a fixed length, by blockwise suffix sorting with a difference cover."""

from __future__ import annotations

import numpy as np

# Every two residues modulo 7 reach this set together after the same shift of 0 to 6.
COVER, PERIOD = (0, 1, 3), 7


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each run of equal keys begins."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(keys) else order


def _named(keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal keys, in key order."""
    order, starts = _groups(keys)
    names = np.empty(len(keys), np.uint64)
    names[order] = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(np.r_[starts, len(keys)]))
    return names


def _tied(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose key another has too, with a number for each group of them."""
    order, starts = _groups(keys)
    sizes = np.diff(np.r_[starts, len(keys)])
    several = np.repeat(sizes > 1, sizes)
    return places[order][several], np.repeat(np.arange(len(starts), dtype=np.uint64), sizes)[several]


def smallest_owners(texts: list[bytes], owners: np.ndarray, length: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """For every substring of ``length`` bytes, the smallest owner of a text that holds it.

    Returns the smallest owner for each start in the joined texts, and where each text begins
    there; starts too near a text's end keep their own owner.  ``length`` is at least 22.

    The suffixes at the cover's positions are ranked first, by the bytes that a substring has
    behind its first six.  Then one bucket of suffixes, those with a common first byte, is sorted
    at a time: by the first eight bytes, then by the last eight, and what is still tied by the
    ranks at a shift where both suffixes meet the cover.  So no comparison reads more than 16
    bytes, and the memory beyond text and ranks is that of one bucket.
    """
    first = np.cumsum([0] + [len(t) for t in texts])
    joined = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    size = int(first[-1])
    owner = np.repeat(np.asarray(owners, np.int64), np.diff(first))
    left = np.repeat(first[1:], np.diff(first)) - np.arange(size)
    eight = np.zeros(size, np.uint64)
    for k in range(8):
        eight = (eight << np.uint64(8)) | joined[k: k + size]

    tail = length - PERIOD + 1
    sample = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER) & (left >= tail))
    ranks = np.zeros(len(sample), np.uint64)
    for offset in [*range(0, tail - 8, 8), tail - 8]:
        ranks = _named((ranks << np.uint64(32)) | _named(eight[sample + offset]))
    rank = np.zeros(size, np.uint32)
    rank[sample] = ranks
    del sample, ranks

    result = owner.copy()
    starts = np.flatnonzero(left >= length)
    starts = starts[np.argsort(joined[starts], kind="stable")]
    edges = np.r_[0, np.flatnonzero(np.diff(joined[starts])) + 1, len(starts)]
    for low, high in zip(edges[:-1], edges[1:]):
        bucket, group = _tied(starts[low:high], eight[starts[low:high]])
        bucket, group = _tied(bucket, (group << np.uint64(32)) | _named(eight[bucket + length - 8]))
        for shift in range(PERIOD):
            met = np.isin((bucket + shift) % PERIOD, COVER)
            places = bucket[met]
            if len(places):
                order, runs = _groups((group[met] << np.uint64(32)) | rank[places + shift])
                least = np.minimum.reduceat(owner[places][order], runs)
                places = places[order]
                result[places] = np.minimum(result[places], np.repeat(least, np.diff(np.r_[runs, len(places)])))
    return result, first
