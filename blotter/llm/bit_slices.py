"""Bit-sliced Hamming distance comparison within buckets of 64-bit fingerprints, 64 candidates per machine word.

Fingerprints are transposed into bit planes: word `w` of plane `b` holds bit `b` of the 64 fingerprints in
block `w`, one per *lane*. Comparing a fingerprint with a block updates all 64 distances at once, using
counters that are also bit-sliced.
"""

from collections.abc import Iterator

import numpy as np

BITS = 64
# The number of (fingerprint, block) comparisons per batch, and the number of planes between pruning checks.
_COMPARISON_BATCH_SIZE = 2**15
_PLANES_PER_CHECK = 8
_ALL_LANES = ~np.uint64(0)


def cluster_buckets(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Fingerprints in the same bucket are linked if their Hamming distance is at most `radius`.
    Buckets are contiguous; `bucket_ends[i]` is the exclusive end index of the bucket containing `i`.
    Matches are merged as they are found, so memory stays linear even if all pairs match.
    """
    planes = _to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    for rows, blocks in _iter_comparison_batches(bucket_ends):
        candidate_lanes = _lane_mask_from(rows + 1 - blocks * BITS) & ~_lane_mask_from(
            bucket_ends[rows] - blocks * BITS
        )
        hits, lanes = _within_radius(
            planes, fingerprints[rows], blocks, candidate_lanes, radius
        )
        hit, lane = np.nonzero(
            np.unpackbits(
                lanes.astype("<u8").view(np.uint8), bitorder="little"
            ).reshape(-1, BITS)
        )
        _union_sets(roots, rows[hits][hit], blocks[hits][hit] * BITS + lane)
    return roots


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.stack(
        [
            np.packbits(padded >> bit & 1 == 1, bitorder="little").view("<u8")
            for bit in range(BITS)
        ]
    )


def _iter_comparison_batches(
    bucket_ends: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches that pair each row with every block containing a later member of its bucket."""
    rows = np.flatnonzero(np.arange(1, len(bucket_ends) + 1) < bucket_ends)
    block_counts = (bucket_ends[rows] - 1) // BITS - (rows + 1) // BITS + 1
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(block_counts) // _COMPARISON_BATCH_SIZE)) + 1
    )
    for batch_rows, batch_counts in zip(
        np.split(rows, split_points), np.split(block_counts, split_points)
    ):
        repeated_rows = np.repeat(batch_rows, batch_counts)
        block_offsets = np.arange(len(repeated_rows)) - np.repeat(
            np.cumsum(batch_counts) - batch_counts, batch_counts
        )
        yield repeated_rows, (repeated_rows + 1) // BITS + block_offsets


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < BITS,
        _ALL_LANES << np.clip(start, 0, BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with any of `lanes` within `radius` of the query, and the matching lanes.

    Counters are initialised so that they overflow exactly when the distance exceeds the radius.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter = [
        np.full(len(queries), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    active = np.arange(len(queries))
    for first_plane in range(0, BITS, _PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_LANES
                for bit in (plane, plane + 1)
            )
            # Carry-save adder: add two difference planes to the counter's lowest bit, producing one carry plane.
            partial_sum = diff_a ^ diff_b
            counter[0], carry = (
                counter[0] ^ partial_sum,
                diff_a & diff_b | counter[0] & partial_sum,
            )
            for digit in range(1, width):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            lanes = lanes & ~carry
        remaining = np.flatnonzero(lanes)
        active, queries, blocks, lanes, *counter = (
            array[remaining] for array in (active, queries, blocks, lanes, *counter)
        )
    return active, lanes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so every entry of `roots` points to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
