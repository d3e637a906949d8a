"""Bit-sliced search for pairs of 64-bit fingerprints within a Hamming radius, with 64 comparisons per machine word."""

from collections.abc import Iterator

import numpy as np

from barflow.llm.batches import concat_ranges

_QUERY_BATCH_SIZE = 1024
_ALL_LANES = np.uint64(2**64 - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``i`` of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + i``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    queries_with_candidates = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    for start in range(0, len(queries_with_candidates), _QUERY_BATCH_SIZE):
        queries = queries_with_candidates[start : start + _QUERY_BATCH_SIZE]
        first_blocks = (queries + 1) // 64
        block_counts = (ends[queries] - 1) // 64 - first_blocks + 1
        queries = np.repeat(queries, block_counts)
        blocks = concat_ranges(first_blocks, block_counts)
        lane_masks = _lane_mask_from(queries + 1 - 64 * blocks) & ~_lane_mask_from(
            ends[queries] - 64 * blocks
        )
        match_indices, lane_masks = _match_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        row, lane = np.nonzero(_unpack_bits(lane_masks))
        yield queries[match_indices[row]], 64 * blocks[match_indices[row]] + lane


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of one block. Return the indices and lane masks of the matches.

    Distances are held in bit-sliced counters, one word per binary digit, biased to overflow when the radius is
    exceeded. A carry-save adder processes two planes at a time. A block is pruned once all its lanes overflow.
    """
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(lane_masks), _ALL_LANES if bias >> pos & 1 else 0, np.uint64)
        for pos in range(width)
    ]
    match_indices = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[pos].take(blocks) ^ (queries >> pos & 1) * _ALL_LANES
            for pos in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ partial_sum,
            diff_a & diff_b | counter_bits[0] & partial_sum,
        )
        for pos in range(1, width):
            counter_bits[pos], carry = (
                counter_bits[pos] ^ carry,
                counter_bits[pos] & carry,
            )
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active_indices = np.flatnonzero(lane_masks)
            match_indices, queries, blocks, lane_masks, *counter_bits = (
                values.take(active_indices)
                for values in (
                    match_indices,
                    queries,
                    blocks,
                    lane_masks,
                    *counter_bits,
                )
            )
            if not len(active_indices):
                break
    return match_indices, lane_masks


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < 64, _ALL_LANES << np.clip(lane, 0, 63).astype(np.uint64), np.uint64(0)
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
