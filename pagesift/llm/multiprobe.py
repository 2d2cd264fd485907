"""Approximate cosine neighbours by multiprobe p-stable hashing.

Unit vectors are hashed by Gaussian projections cut into slots (Datar et al., 2004); between unit
vectors, a smaller distance is a larger cosine. Besides its own bucket in each table, a query visits
the buckets across its nearest slot boundaries, the likeliest first (Lv et al., 2007). The rows met
in all tables are merged and ranked by their exact cosine. Every block has its own tables.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, lit

from pagesift.llm.ranges import concatenated_ranges
from pagesift.llm.vector_blocks import (
    Batch,
    Blocking,
    Found,
    Vectors,
    as_matrix,
    best_rows,
    search_blocks,
    usable_vectors,
)
from pagesift.operators.joins import shuffle_join
from pagesift.scratch import stage

# The slot widths that tuning chooses from. At the widest, all unit vectors share their buckets.
_WIDTHS = np.geomspace(0.05, 50, 256)
_ROWS_AT_ONCE = 2048
_QUERIES_AT_ONCE = 128


@dataclass(frozen=True)
class Hashing:
    """The shape of the hash tables. Without a slot ``width``, one is tuned to the corpus."""

    n_tables: int = 32
    n_projections: int = 14
    n_probes: int = 64
    width: float | None = None
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    hashing: Hashing = Hashing(),
    target_recall: float = 0.98,
    tuning_rows: int = 256,
    blocking: Blocking = Blocking(),
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` largest cosines found for each query.

    Every row is indexed. The slot width is the smallest at which ``tuning_rows`` rows of the corpus
    find ``target_recall`` of their true neighbours among all rows. A query whose probes meet fewer
    than ``k`` rows in the whole corpus is compared with every row, so it gets fewer than ``k``
    rows only if there are no more. Zero vectors take no part, nor do those that ``usable_vectors``
    leaves out. A query never finds its own id, ties go to the smaller id, other columns are
    ignored and an empty table gives no rows.
    """
    queries = _directed(queries)
    corpus = _directed(corpus)
    if hashing.width is None:
        pairs = _true_pairs(corpus, k, tuning_rows, blocking)
        hashing = _tuned(hashing, *pairs, target_recall)

    def search(asked: Batch, block: Vectors) -> Iterator[Found]:
        rows = _Cosines(block.values)
        wanted = _Cosines(asked.values)
        tables = HashTables(hashing, rows.unit())
        for at, query_id in enumerate(asked.ids):
            candidates = np.flatnonzero(
                tables.visit(wanted.unit(at)) & (block.ids != query_id)
            )
            yield best_rows(candidates, rows.between(candidates, wanted, at), k)

    hashed = stage(search_blocks(queries, corpus, search, k, np.float64, blocking))
    answered = hashed.filter(col("rank") == k).select("query_id")
    outliers = stage(
        shuffle_join(queries, answered.toDF("vec_id"), "vec_id", "left_anti")
    )
    if outliers.isEmpty():
        return hashed
    kept = shuffle_join(hashed, answered, "query_id", "left_semi")
    return kept.unionByName(_exact(outliers, corpus, k, blocking))


def exact_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 5, blocking: Blocking = Blocking()
) -> DataFrame:
    """The true ``nearest_neighbours`` by brute force, as a yardstick."""
    return _exact(_directed(queries), _directed(corpus), k, blocking)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that were found; 1 if there are none."""
    hits = found.select("query_id", "vec_id", lit(1.0).alias("hit"))
    compared = shuffle_join(exact, hits, ["query_id", "vec_id"], "left")
    return compared.selectExpr("coalesce(avg(coalesce(hit, 0D)), 1D)").first()[0]


class HashFamily:
    """Bucket keys of unit vectors. The same seed gives the same keys in every task."""

    def __init__(self, hashing: Hashing, n_dimensions: int) -> None:
        random = np.random.default_rng(hashing.seed)
        shape = (hashing.n_tables, hashing.n_projections)
        # A key is a random linear combination of slots, so a step in one slot is one addition.
        self._steps = random.integers(-(2**62), 2**62, shape)
        self._bases = random.integers(-(2**62), 2**62, hashing.n_tables)
        self._offsets = random.random(shape)
        self._projections = (
            random.standard_normal((n_dimensions, *shape)) / hashing.width
        )
        self._perturbations = perturbations(hashing.n_projections, hashing.n_probes)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        return self._key(self._positions(vectors))

    def probes(self, query: np.ndarray) -> np.ndarray:
        """The buckets to visit in each table, in order of their estimated chance of success."""
        positions = self._positions(query)
        to_boundary = np.hstack([positions % 1, 1 - positions % 1])
        steps = np.hstack([-self._steps, self._steps])
        nearest_first = np.take_along_axis(steps, to_boundary.argsort(axis=1), axis=1)
        return self._key(positions)[:, None] + nearest_first @ self._perturbations.T

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(vectors, self._projections, 1) + self._offsets

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self._steps).sum(
            axis=-1
        ) + self._bases


class HashTables:
    """The buckets of all tables over some unit vectors."""

    def __init__(self, hashing: Hashing, vectors: np.ndarray) -> None:
        self._family = HashFamily(hashing, vectors.shape[1])
        self._n_rows = len(vectors)
        parts = np.array_split(vectors, 1 + len(vectors) // _ROWS_AT_ONCE)
        keys = np.concatenate([self._family.keys(part) for part in parts]).ravel()
        self._members = keys.argsort() // hashing.n_tables
        self._buckets, self._sizes = np.unique(keys, return_counts=True)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def visit(self, query: np.ndarray) -> np.ndarray:
        """For each row, whether it lies in any bucket that the query probes."""
        probes = self._family.probes(query).T.ravel()
        at = np.searchsorted(self._buckets, probes) % len(self._buckets)
        at = at[self._buckets[at] == probes]
        is_met = np.zeros(self._n_rows, bool)
        is_met[
            self._members[concatenated_ranges(self._starts[at], self._sizes[at])]
        ] = True
        return is_met


def perturbations(n_projections: int, n_probes: int) -> np.ndarray:
    """For each probe, which of a query's slot boundaries to cross, counted from the nearest.

    Probes are in order of the expected squared distance to those boundaries; the first crosses
    none. Boundaries at mirrored places belong to one slot, so no probe crosses both.
    """
    n = n_projections
    place = np.arange(1, n_projections + 1)
    near = place * (place + 1) / (4 * (n + 1) * (n + 2))
    costs = np.concatenate([near, (1 - place / (n + 1) + near)[::-1]])
    chosen, waiting = [[]], [(costs[0], [0])]
    while waiting and len(chosen) < n_probes:
        _, crossed = heapq.heappop(waiting)
        if not any(2 * n - 1 - boundary in crossed for boundary in crossed):
            chosen.append(crossed)
        if (following := crossed[-1] + 1) < 2 * n:
            for successor in ([*crossed[:-1], following], [*crossed, following]):
                heapq.heappush(waiting, (costs[successor].sum(), successor))
    return np.array(
        [np.isin(np.arange(2 * n), crossed) for crossed in chosen], np.int64
    )


class _Cosines:
    """Vectors scaled by powers of two, which keeps squares finite and changes no cosine."""

    def __init__(self, values: np.ndarray) -> None:
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self._values = np.ldexp(values, -exponents)
        self._lengths = np.linalg.norm(self._values, axis=1)

    def unit(self, rows: int | slice = slice(None)) -> np.ndarray:
        return self._values[rows] / self._lengths[rows, None]

    def between(self, rows: np.ndarray, other: _Cosines, at: int) -> np.ndarray:
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie.
        products = np.einsum("ij,j->i", self._values[rows], other._values[at])
        return products / (self._lengths[rows] * other._lengths[at])


def _directed(rows: DataFrame) -> DataFrame:
    return usable_vectors(rows.filter(exists("embedding", lambda x: x != 0)))


def _exact(
    queries: DataFrame, corpus: DataFrame, k: int, blocking: Blocking
) -> DataFrame:
    def search(asked: Batch, block: Vectors) -> Iterator[Found]:
        rows = _Cosines(block.values)
        wanted = _Cosines(asked.values)
        row_units = rows.unit()
        n_best = min(k + 1, len(block.ids))
        for first in range(0, len(asked.ids), _QUERIES_AT_ONCE):
            rough = wanted.unit(slice(first, first + _QUERIES_AT_ONCE)) @ row_units.T
            for at, cosines in enumerate(rough, first):
                contends = cosines >= np.partition(cosines, -n_best)[-n_best] - 1e-9
                candidates = np.flatnonzero(contends & (block.ids != asked.ids[at]))
                yield best_rows(candidates, rows.between(candidates, wanted, at), k)

    return search_blocks(queries, corpus, search, k, np.float64, blocking)


def _true_pairs(
    corpus: DataFrame, k: int, n_rows: int, blocking: Blocking
) -> list[np.ndarray]:
    """The unit vectors of at most ``n_rows * k`` pairs of a sampled row and a true neighbour."""
    sample = corpus.orderBy(F.hash("vec_id"), "vec_id").limit(n_rows)
    pairs = _exact(sample, corpus, k, blocking).join(
        broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    ends = (
        corpus.join(broadcast(pairs), "vec_id").select("query", "embedding").toArrow()
    )
    both = pa.chunked_array(ends[0].chunks + ends[1].chunks, ends[0].type)
    return np.split(_Cosines(as_matrix(both, np.float64)).unit(), 2)


def _tuned(
    hashing: Hashing, queries: np.ndarray, neighbours: np.ndarray, target: float
) -> Hashing:
    def reaches_target(width: float) -> bool:
        family = HashFamily(replace(hashing, width=width), queries.shape[1])
        n_found = sum(
            (family.probes(query) == keys[:, None]).any()
            for query, keys in zip(queries, family.keys(neighbours))
        )
        return bool(n_found >= target * len(queries))

    at = bisect_left(_WIDTHS, True, hi=len(_WIDTHS) - 1, key=reaches_target)
    return replace(hashing, width=float(_WIDTHS[at]))
