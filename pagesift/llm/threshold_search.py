"""Exact top-k inner products by the threshold algorithm (Fagin, Lotem and Naor, 2003).

A block keeps one sorted list per dimension. A query reads each list from the end that its sign
favours and scores every row it meets in full. No unseen row can score more than the query's
product with the values last read, so the search stops once that bound cannot beat the kth result.
That result is carried from block to block, so later blocks are left sooner. The search stops early
when a few dimensions dominate, and reads most rows when all matter alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from pagesift.llm.vector_blocks import (
    Batch,
    Blocking,
    Found,
    Vectors,
    best_rows,
    search_blocks,
    usable_vectors,
)

_LONG = np.iinfo(np.int64)


def quantize(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """Turn each ``embedding`` component x into floor(scale * x), or null if x is not finite."""
    whole = f"x -> if(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    return rows.withColumn("embedding", expr(f"transform(embedding, {whole})"))


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, k: int = 10, blocking: Blocking = Blocking()
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products, or all.

    Both tables have a ``vec_id`` and an integer ``embedding``; ``usable_vectors`` says which rows
    take part. A query never finds its own id, ties go to the smaller id, other columns are ignored
    and an empty table gives no rows. Scores are exact, but stop at the ends of the 64-bit range.
    """
    for rows in (queries, corpus):
        if not isinstance(
            rows.select("embedding").schema[0].dataType.elementType, IntegralType
        ):
            raise TypeError("Exact search needs integer vectors; quantize them first")

    def search(asked: Batch, block: Vectors) -> Iterator[Found]:
        lists = SortedLists(block.values)
        for at, query in enumerate(asked.values):
            yield lists.top(
                query, k, seen=block.ids == asked.ids[at], to_beat=asked.to_beat(at)
            )

    queries = usable_vectors(queries)
    corpus = usable_vectors(corpus)
    return search_blocks(queries, corpus, search, k, np.int64, blocking)


class SortedLists:
    """The rows of an integer matrix in ascending order of each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._lists = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._largest = max(-int(vectors.min()), int(vectors.max()))

    def top(
        self, query: np.ndarray, k: int, seen: np.ndarray, to_beat: int | None = None
    ) -> Found:
        """The best ``k`` of the rows not yet ``seen``. Rows are marked there as they are scored.

        Rows that score no more than ``to_beat`` may be passed over.
        """
        n_rows = len(self._vectors)
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        if self._largest * sum(map(abs, query.tolist())) > _LONG.max:
            query = query.astype(object)
        from_top = query[dimensions, None] > 0
        best = scores = np.empty(0, np.int64)
        depth = 0
        while not seen.all():
            # Reading half as deep again each time keeps the steps few and overshoots by little.
            steps = np.arange(depth, min(depth + max(depth // 2, k), n_rows))
            met = self._lists[
                dimensions[:, None], np.where(from_top, n_rows - 1 - steps, steps)
            ]
            depth += len(steps)

            before = seen.copy()
            seen[met] = True
            fresh = np.flatnonzero(seen != before)
            fresh_scores = _products(self._vectors[fresh], query)
            best, scores = best_rows(
                np.append(best, fresh), np.append(scores, fresh_scores), k
            )

            frontier = self._vectors[met[:, -1], dimensions]
            bound = _products(frontier[None], query[dimensions])[0]
            if to_beat is not None and bound <= to_beat:
                break
            # At an equal score, only an unseen row before the kth would displace it.
            if len(best) == k and (bound, -seen.argmin()) < (scores[-1], -best[-1]):
                break
        return best, scores


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    products = rows @ query
    if products.dtype == object:
        return products.clip(_LONG.min, _LONG.max).astype(np.int64)
    return products
