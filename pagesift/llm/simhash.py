"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Only distinct fingerprints are compared, so any number of exact duplicates costs one row.
Fingerprints are bucketed so that every near-duplicate pair shares a bucket. Oversized buckets are
split into tiles of bounded size, and each tile is searched with bit-sliced counters. Each tile
emits a spanning forest rather than all matching pairs. The search has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from pagesift.llm.bit_slices import BITS, find_near_pairs
from pagesift.llm.texts import map_texts, unused_column_name
from pagesift.operators.components import connected_components
from pagesift.operators.joins import SizedLookup, salted_join, shuffle_join
from pagesift.operators.partitioning import repartition_by_keys
from pagesift.scratch import stage

_HASH_SEED = 42
# Shuffling a fingerprint into one more bucket costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 500


@dataclass(frozen=True)
class SimHash:
    """Links documents whose fingerprints are within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it is
    set in more than half of the text's XXH64 shingle hashes, counting duplicates. A text shorter
    than ``shingle_words`` is a single shingle. Null or blank texts have fingerprint zero and are
    matched like any other. ``tile_rows`` bounds the work per tile and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_rows) < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(
                f"Sizes must be positive and the distance below {BITS}: {self}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, fingerprint, component_id`` for every row, including duplicates.

        ``component_id`` is the smallest ID in the connected component, or null if all are null.
        """
        members = self._members(docs)
        joined = salted_join(
            members.drop("row"), _select_group_representatives(members), "group", "left"
        )
        return joined.select(
            "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one full row per group, choosing the smallest ``doc_id`` with nulls last."""
        key_col = unused_column_name(docs, "key")
        rank_col = unused_column_name(docs, "copy")
        representatives = _select_group_representatives(self._members(docs)).select(
            col("leader").alias(key_col)
        )
        # Spark keeps only the first row per key in each task, so duplicates are not shuffled.
        window = Window.partitionBy(key_col).orderBy(
            to_json(struct("*").dropFields("text"))
        )
        ranked = docs.withColumn(key_col, _row_key()).withColumn(
            rank_col, row_number().over(window)
        )
        # A semi join would be pushed below the window, shuffling the texts twice.
        return shuffle_join(
            ranked.filter(col(rank_col) == 1), representatives, key_col
        ).drop(key_col, rank_col)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``fingerprint`` edges ``a, b`` with the same connectivity as all near pairs."""
        distinct = stage(fingerprints.select("fingerprint").distinct())
        masks = bucket_masks(self.max_distance, distinct.count())
        bucket_keys = [
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
        ]
        bucketed = distinct.withColumn("bucket", explode(array(*bucket_keys)))
        tiled = repartition_by_keys(self._tiles(bucketed), "tile").sortWithinPartitions(
            "tile"
        )
        return tiled.mapInArrow(self._forests, "a long, b long").distinct()

    def _members(self, docs: DataFrame) -> DataFrame:
        fingerprint = map_texts(self._fingerprints, "long").alias("fingerprint")
        fingerprinted = stage(
            docs.select("doc_id", _row_key().alias("row"), fingerprint)
        )
        components = connected_components(self.links(fingerprinted)).toDF(
            "fingerprint", "group"
        )
        members = salted_join(fingerprinted, components, "fingerprint", "left")
        return stage(members.withColumn("group", coalesce("group", "fingerprint")))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        fingerprint_bits = np.empty((len(texts), BITS), bool)
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            words = text.lower().split()
            shifted = (
                words[offset:] for offset in range(min(self.shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "u8"
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(0, dtype=np.uint32)
            )
            fingerprint_bits[row] = bit_counts > len(hashes) // 2
        return pa.array(np.packbits(fingerprint_bits).view(np.int64))

    def _tiles(self, bucketed: DataFrame) -> DataFrame:
        """Split oversized buckets into sub-buckets and create one tile per pair of sub-buckets."""
        n_pieces = ceil(count("*") / self.tile_rows).alias("n_pieces")
        oversized = SizedLookup.store(
            bucketed.groupBy("bucket").agg(n_pieces).filter("n_pieces > 1")
        )
        with_piece_counts = oversized.join(bucketed, "bucket", "left").fillna(
            {"n_pieces": 1}
        )
        paired = with_piece_counts.selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_pieces) AS own",
            "explode(sequence(0, n_pieces - 1)) AS other",
        ).filter("own != other OR n_pieces = 1")
        tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
        return paired.select(tile.alias("tile"), "fingerprint")

    def _forests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, fingerprints in _rebatch_by_tile(batches):
            roots = np.arange(len(tiles))
            ends = np.searchsorted(tiles, tiles, "right")
            for left, right in find_near_pairs(
                fingerprints.view(np.uint64), ends, self.max_distance
            ):
                _union_pairs(roots, left, right)
            is_child = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[roots[is_child]], "b": fingerprints[is_child]}
            )


def _row_key() -> Column:
    """Build a key that identifies a row by ID and text hash, and sorts by ID with nulls last."""
    # Match the staged key's type; otherwise the join would add a cast and an extra shuffle.
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast("struct<no_id: boolean, doc_id: long, digest: long>")


def _select_group_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(F.min("row").alias("leader"))


def bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into parts, of which at most ``radius`` can differ. More parts mean more
    masks but smaller buckets, so the optimal count depends on the number of fingerprints.
    """

    def estimate_cost(n_parts: int) -> float:
        bucket_rows = n_fingerprints / 2 ** (BITS * (1 - radius / n_parts))
        return math.comb(n_parts, radius) * (_COMPARISONS_PER_ROW + bucket_rows / 2)

    n_parts = min(range(radius + 1, BITS + 1), key=estimate_cost)
    # Interleaving leaves differing bits in the first bit planes, so blocks are pruned early.
    parts = [
        sum(1 << bit for bit in range(offset, BITS, n_parts))
        for offset in range(n_parts)
    ]
    masks = [sum(subset) for subset in combinations(parts, n_parts - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        boundary = np.searchsorted(tiles, batch["tile"][0].as_py())
        if boundary:
            yield tiles[:boundary], fingerprints[:boundary]
        tiles = np.concatenate([tiles[boundary:], batch["tile"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[boundary:], batch["fingerprint"].to_numpy()]
        )
    if len(tiles):
        yield tiles, fingerprints


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]
