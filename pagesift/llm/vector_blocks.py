"""Blockwise top-k search of query vectors against a corpus.

The corpus is hash-partitioned by id into shards, and the queries into batches, so duplicate vectors
do not cause skew. Each task holds one batch in memory, streams one shard a block at a time, and
returns ``k`` rows per query regardless of the number of blocks. Batches and blocks are bounded in
bytes. Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall

from pagesift.operators.partitioning import get_task_count
from pagesift.operators.top_k import top_k
from pagesift.scratch import stage

# Smaller shards do not justify replicating every query to them, even if a core is idle.
_MIN_SHARD_ROWS = 2**12
_BYTES_PER_NUMBER = 8

ScoredPositions = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockLimits:
    """Per-task memory limits. The corpus is shuffled once per query batch."""

    block_rows: int = 2**15
    block_bytes: int = 2**25
    batch_bytes: int = 2**27

    def rows_per_block(self, dim: int) -> int:
        """Return the number of ``dim``-dimensional vectors to index per block."""
        return max(
            min(self.block_rows, self.block_bytes // (_BYTES_PER_NUMBER * dim)), 1
        )

    def queries_per_batch(self, dim: int, k: int) -> int:
        """Return how many queries fit in a batch, including their top ``k`` ids and scores."""
        return max(self.batch_bytes // (_BYTES_PER_NUMBER * (dim + 2 * k)), 1)


@dataclass(frozen=True)
class Vectors:
    """Vectors sorted by id, so breaking ties by position favours the smaller id."""

    ids: np.ndarray
    values: np.ndarray


class QueryBatch:
    """A batch of queries and their running top-k results within one ``shard``."""

    def __init__(self, queries: Vectors, shard: int, k: int) -> None:
        self.ids = queries.ids
        self.values = queries.values
        self.shard = shard
        self._k = k
        self._n_best = np.zeros(len(self.ids), np.int64)
        self._best = np.zeros((len(self.ids), k), np.int64)
        self._scores = np.zeros((len(self.ids), k), self.values.dtype)

    def to_beat(self, query_idx: int) -> float | None:
        """Return a query's kth score, if any. Later rows have larger ids, so they must exceed it."""
        return (
            self._scores[query_idx, -1] if self._n_best[query_idx] == self._k else None
        )

    def offer(self, query_idx: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new candidates into a query's top-k results."""
        filled = np.s_[query_idx, : self._n_best[query_idx]]
        ids = np.append(self._best[filled], ids)
        scores = np.append(self._scores[filled], scores)
        self._n_best[query_idx] = n_best = min(len(ids), self._k)
        self._best[query_idx, :n_best], self._scores[query_idx, :n_best] = select_top_k(
            ids, scores, self._k
        )

    def found(self) -> pa.RecordBatch:
        """Return the current results as ``query_id, vec_id, score``."""
        is_filled = np.arange(self._k) < self._n_best[:, None]
        columns = [
            np.repeat(self.ids, self._n_best),
            self._best[is_filled],
            self._scores[is_filled],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Filter, deduplicate and stage vectors as ``vec_id, embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. If an id has
    multiple vectors, the lexicographically smallest is kept.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = df.filter(col("vec_id").isNotNull() & is_finite)
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return stage(by_id.agg(F.min("embedding").alias("embedding")))


def search_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: Callable[[QueryBatch, Vectors], Iterator[ScoredPositions]],
    k: int,
    dtype: type[np.int64 | np.float64],
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return each query's top ``k`` results as ``query_id, rank, vec_id, score``.

    Both inputs must come from ``prepare_vectors``. ``search_fn(batch, block)`` yields the positions
    and scores of each query's top rows in the block. Ties go to the smaller id, and shorter vectors
    are zero-padded.
    """
    spark = corpus.sparkSession
    (n_queries, query_dim), (n_rows, corpus_dim) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(corpus)
    dim = max(query_dim, corpus_dim)
    n_best = min(k, n_rows)
    block_rows = limits.rows_per_block(dim)
    n_batches = math.ceil(n_queries / limits.queries_per_batch(dim, n_best))
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_SHARD_ROWS
    )
    n_shards = min(
        max(math.ceil(n_rows / block_rows), target_parallelism),
        math.ceil(get_task_count(spark) / n_batches),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            f"{bucket_col == 'batch'} AS is_query",
        )

    def to_vectors(table: pa.Table) -> Vectors:
        return Vectors(
            table["vec_id"].to_numpy(), to_padded_matrix(table["embedding"], dtype, dim)
        )

    def to_query_batch(table: pa.Table) -> QueryBatch:
        return QueryBatch(to_vectors(table), table["shard"][0].as_py(), n_best)

    def search_shard(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = None
        for is_query, group in groupby(
            _split_at_query_boundary(chunks), lambda chunk: chunk["is_query"][0].as_py()
        ):
            if is_query:
                batch = to_query_batch(pa.Table.from_batches(group))
            elif batch is not None:
                for block in map(to_vectors, _iter_blocks(group, block_rows)):
                    for query_idx, (positions, scores) in enumerate(
                        search_fn(batch, block)
                    ):
                        batch.offer(query_idx, block.ids[positions], scores)
                yield batch.found()

    combined = bucket_and_replicate(
        corpus, "shard", n_shards, "batch", n_batches
    ).unionByName(bucket_and_replicate(queries, "batch", n_batches, "shard", n_shards))
    partitioned = combined.repartitionById(
        n_shards * n_batches, col("shard") * n_batches + col("batch")
    )
    schema = (
        f"query_id long, vec_id long, score {'long' if dtype is np.int64 else 'double'}"
    )
    ordered = partitioned.sortWithinPartitions(desc("is_query"), "vec_id")
    candidates = ordered.mapInArrow(search_shard, schema)
    ranked = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def select_top_k(positions: np.ndarray, scores: np.ndarray, k: int) -> ScoredPositions:
    """Return the top ``k`` positions and scores, highest first. Ties go to the lower position."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        positions = positions[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((~positions, scores))[::-1][:k]
    return positions[order], scores[order]


def to_padded_matrix(
    lists: pa.ChunkedArray, dtype: type, min_dim: int = 1
) -> np.ndarray:
    """Convert numeric lists to the rows of a zero-padded matrix of at least ``min_dim`` columns."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_dim)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum vector length, each at least 1."""
    return df.selectExpr(
        "greatest(count(*), 1)", "greatest(max(size(embedding)), 1)"
    ).first()


def _split_at_query_boundary(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the record batch in which the query rows end and the corpus rows begin."""
    for chunk in chunks:
        n_queries = chunk["is_query"].true_count
        yield from filter(len, (chunk[:n_queries], chunk[n_queries:]))


def _iter_blocks(
    chunks: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    remainder: list[pa.RecordBatch] = []
    for chunk in chunks:
        buffer = pa.Table.from_batches([*remainder, chunk])
        while len(buffer) >= block_rows:
            yield buffer[:block_rows]
            buffer = buffer[block_rows:]
        remainder = list(filter(len, buffer.to_batches()))
    if remainder:
        yield pa.Table.from_batches(remainder)
