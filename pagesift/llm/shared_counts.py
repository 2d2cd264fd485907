"""Aggregate counts by key across blocks and return to each block the global totals for its keys.

Each block splits its sorted keys into one slice per shard. Each shard sums its slices and returns
one response per slice. A key is shuffled once per block, so there are no hot keys and a shard is no
larger than a block. With very many blocks, slices would shrink to single keys, so aggregation runs
in multiple levels: a first-level shard sums a subset of the blocks and forwards its partial sums
in the same way as a block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SLICES_SCHEMA = "sender long, shard long, keys binary, counts binary"
_RESPONSES_SCHEMA = "sender long, shard long, counts binary"


@dataclass(frozen=True)
class Shards:
    """A level of ``2 ** n_bits`` shards whose IDs start with the top ``key_bits`` of their keys."""

    n_bits: int
    key_bits: int
    bits_per_level: int

    @classmethod
    def first_level(cls, n_blocks: int, max_slices: int) -> Shards:
        """Create the first level for ``n_blocks``, with at most ``max_slices`` slices per block."""
        n_bits = max((n_blocks - 1).bit_length(), 1)
        n_levels = math.ceil(n_bits / (max_slices.bit_length() - 1))
        bits_per_level = math.ceil(n_bits / n_levels)
        return cls(n_bits, bits_per_level, bits_per_level)

    def slices(
        self, sender: int, route: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Split sorted key hashes and counts by shard. ``route`` sets the shard IDs' low bits."""
        route_bits = self.n_bits - self.key_bits
        prefixes = (keys >> (64 - self.key_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
        deltas = (
            np.diff(part, prepend=np.uint64(0)) for part in np.split(keys, starts[1:])
        )
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "shard": prefixes[starts] << route_bits | route % 2**route_bits,
                "keys": list(map(pack, deltas)),
                "counts": list(map(pack, np.split(counts, starts[1:]))),
            }
        )

    def answers(self, slices: DataFrame) -> DataFrame:
        """Return the global totals for each slice. Senders decode them with ``assemble_totals``."""
        by_shard = slices.groupBy("shard")
        if self.key_bits == self.n_bits:
            return by_shard.applyInArrow(_respond_with_shard_sums, _RESPONSES_SCHEMA)
        next_level = replace(
            self, key_bits=min(self.key_bits + self.bits_per_level, self.n_bits)
        )

        def forward_partial_sums(shard: pa.Table) -> pa.Table:
            shard_id, (keys, _, sums) = shard["shard"][0].as_py(), _sum_shard_counts(
                shard
            )
            return next_level.slices(shard_id, shard_id, keys, sums)

        def distribute_totals(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
            keys, slice_indices, _ = _sum_shard_counts(shard)
            return _build_responses(
                shard, slice_indices, assemble_totals(shard_responses, len(keys))
            )

        responses = next_level.answers(
            by_shard.applyInArrow(forward_partial_sums, SLICES_SCHEMA)
        )
        return by_shard.cogroup(responses.groupBy("sender")).applyInArrow(
            distribute_totals, _RESPONSES_SCHEMA
        )


def assemble_totals(responses: pa.Table, n_keys: int) -> np.ndarray:
    """Decode a sender's responses into one row of totals per key, in the original key order."""
    packed = responses.sort_by("shard")["counts"].to_pylist()
    return np.concatenate(list(map(unpack, packed))).reshape(n_keys, -1)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices, with low memory overhead."""
    order = values.argsort()
    values = values[order]
    is_new = np.append(True, values[1:] != values[:-1])
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return values[is_new], inverse


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers by byte plane, which is far more compact than shuffle compression."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat, signed int64 array."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.ravel().view(np.int64)


def _sum_shard_counts(
    shard: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return a shard's distinct keys, each slice's indices into them, and the sums per key."""
    slice_keys = [
        unpack(deltas).view(np.uint64).cumsum() for deltas in shard["keys"].to_pylist()
    ]
    keys, inverse = distinct(np.concatenate(slice_keys))
    counts = np.concatenate(list(map(unpack, shard["counts"].to_pylist())))
    sums = [
        np.bincount(inverse, column) for column in counts.reshape(len(inverse), -1).T
    ]
    ends = np.cumsum(list(map(len, slice_keys)))
    return keys, np.split(inverse, ends[:-1]), np.column_stack(sums).astype(np.int64)


def _respond_with_shard_sums(shard: pa.Table) -> pa.Table:
    return _build_responses(shard, *_sum_shard_counts(shard)[1:])


def _build_responses(
    shard: pa.Table, slice_indices: list[np.ndarray], sums: np.ndarray
) -> pa.Table:
    packed_sums = pa.array([pack(sums[indices]) for indices in slice_indices])
    return shard.select(["sender", "shard"]).append_column("counts", packed_sums)
