"""Bit-sliced Hamming-distance search over 64-bit fingerprints, with 64 comparisons per word.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint. Each
machine word of a plane (a block) covers 64 fingerprints (its lanes). Distances are stored the same
way in a few counter planes, so each bitwise operation updates 64 of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pagesift.llm.ranges import concatenated_ranges

BITS = 64

_ALL_LANES = np.uint64(2**BITS - 1)
_BLOCKS_PER_BATCH = 2**14
_PLANES_PER_CHECK = 8


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_block = (rows + 1) // BITS
    n_blocks = (ends[rows] - 1) // BITS - first_block + 1
    all_rows = np.repeat(rows, n_blocks)
    all_blocks = concatenated_ranges(first_block, n_blocks)
    for i in range(0, len(all_rows), _BLOCKS_PER_BATCH):
        rows = all_rows[i : i + _BLOCKS_PER_BATCH]
        blocks = all_blocks[i : i + _BLOCKS_PER_BATCH]
        masks = _lane_mask_from(rows + 1 - blocks * BITS) & ~_lane_mask_from(
            ends[rows] - blocks * BITS
        )
        indices, masks = _find_lanes_within_radius(
            planes, fingerprints[rows], blocks, masks, radius
        )
        matches, lanes = np.nonzero(_unpack_bits(masks))
        yield rows[indices[matches]], blocks[indices[matches]] * BITS + lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    as_bytes = words.astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    by_plane = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    return np.ascontiguousarray(np.packbits(by_plane, axis=1, bitorder="little")).view(
        "<u8"
    )


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < BITS, _ALL_LANES << lane.clip(0, BITS - 1).astype(np.uint64), 0
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by ``masks``.

    Return the indices of probes with a match within ``radius`` and masks of their matching lanes.
    """
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (bias >> bit & 1)) for bit in range(width)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        a, b = (
            planes[p][blocks] ^ ((probes >> p & 1) * _ALL_LANES)
            for p in (plane, plane + 1)
        )
        # A carry-save adder consumes two planes and produces one carry for the higher counter bits.
        partial_sum = a ^ b
        carry = (a & b) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for bit in range(1, width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        masks = masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(masks)
            indices, probes, blocks, masks = (
                indices[active],
                probes[active],
                blocks[active],
                masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return indices, masks
