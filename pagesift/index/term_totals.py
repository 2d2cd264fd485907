"""Sum counts by term for high-cardinality data, such as phrases, where most terms are rare.

On such data, ``groupBy`` gains little from partial aggregation, and shuffles and spills many times
the size of the text. Sorted terms share prefixes, so each task instead sorts and aggregates one run
of rows at a time, and Spark shuffles one compressed slice of the run per reduce task. Small slices
compress poorly, so with many term ranges, each task receives several and sums them sequentially.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, lit, rand, sequence, size

from pagesift.index.runs import concat_batches, release_memory, rebatch_by_size

_RUN_BYTES = 48 * 2**20
_MAX_ROWS_PER_RANGE = 1_500_000
# Smaller ranges do not justify the overhead of a separate task.
_MIN_ROWS_PER_RANGE = 2**15
_SAMPLES_PER_RANGE = 100
_SLICES_PER_RUN = 48
# A task keeps its ranges compressed in memory, at about 10 MB each.
_MAX_RANGES_PER_TASK = 16
_ROWS_PER_CHUNK = 2**16
# The fastest compression levels miss matches as short as a word.
_ZSTD_LEVEL = 7


def sum_by_term(df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Group by ``term`` and sum all other columns, which must be longs. Nulls are not allowed.

    Each output partition holds the sorted terms between two of the sorted ``bounds``. The bounds
    only control partitioning and do not affect the sums.
    """
    fixed_row_bytes = 8 * len(df.columns)
    n_tasks = max(_SLICES_PER_RUN, df.sparkSession.sparkContext.defaultParallelism)
    ranges_per_task = min(math.ceil((len(bounds) + 1) / n_tasks), _MAX_RANGES_PER_TASK)
    task_bounds = bounds[ranges_per_task - 1 :: ranges_per_task]

    def estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["term"]).to_numpy() + fixed_row_bytes

    def aggregate_and_slice(run: pa.RecordBatch) -> pa.RecordBatch:
        sums = _TermSums(run)
        offsets = [
            0,
            *(bisect_left(range(len(sums)), b, key=sums.term) for b in task_bounds),
            len(sums),
        ]
        serialized = {
            n: _serialize_rows(sums.rows(a, b))
            for n, (a, b) in enumerate(pairwise(offsets))
            if a < b
        }
        return pa.record_batch(
            {
                "part": pa.array(list(serialized), pa.int32()),
                "slice": list(serialized.values()),
            }
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            aggregate_and_slice,
            rebatch_by_size(batches, estimate_row_sizes, _RUN_BYTES),
        )
        release_memory()

    def split_by_range(
        slices: list[bytes], inner_bounds: Sequence[str]
    ) -> list[list[bytes]]:
        ranges = [[] for _ in range(len(inner_bounds) + 1)]
        batches = _deserialize_batches(slices.pop() for _ in range(len(slices)))
        for run in rebatch_by_size(batches, estimate_row_sizes, _RUN_BYTES):
            bound_masks = (
                pc.greater_equal(run["term"], bound) for bound in inner_bounds
            )
            range_ids = sum(mask.to_numpy(zero_copy_only=False) for mask in bound_masks)
            for range_id in np.flatnonzero(np.bincount(range_ids)):
                ranges[range_id].append(
                    _serialize_rows(run.filter(range_ids == range_id))
                )
        return ranges

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, inner_bounds = [], ()
        for batch in filter(len, batches):
            slices += batch["slice"].to_pylist()
            first_range = batch["part"][0].as_py() * ranges_per_task
            inner_bounds = bounds[first_range : first_range + ranges_per_task - 1]
        for range_slices in filter(
            None, split_by_range(slices, inner_bounds) if inner_bounds else [slices]
        ):
            yield from _TermSums(_deserialize_rows(range_slices)).chunks()
            range_slices.clear()
            release_memory()

    slices_df = df.mapInArrow(map_partition, "part int, slice binary")
    return slices_df.repartitionById(len(task_bounds) + 1, "part").mapInArrow(
        reduce_partition, df.schema
    )


def compute_term_bounds(df: DataFrame) -> list[str]:
    """Compute balanced range bounds for the ``term`` column. ``df`` should be cheap to rescan."""
    return compute_range_bounds(
        df.sparkSession, df.count(), lambda fraction: df.sample(fraction, seed=0)
    )


def compute_phrase_bounds(analyzed: DataFrame, max_words: int) -> list[str]:
    """Compute balanced bounds for phrases of up to ``max_words`` without generating them all."""
    n_words = analyzed.agg(F.sum(size("words"))).first()[0] or 0

    def sample_phrases(fraction: float) -> DataFrame:
        step = math.ceil(1 / (fraction * max_words))
        return (
            analyzed.withColumn("start", (rand(0) * step).cast("int") + 1)
            .filter(col("start") <= size("words"))
            .withColumn("start", explode(sequence("start", size("words"), lit(step))))
            .select(array_join(F.slice("words", "start", max_words), " ").alias("term"))
        )

    return compute_range_bounds(
        analyzed.sparkSession, n_words * max_words, sample_phrases
    )


def compute_range_bounds(
    spark: SparkSession, n_rows: int, sample: Callable[[float], DataFrame]
) -> list[str]:
    """Compute term bounds that split rows into size-limited ranges, using ``sample(fraction)``."""
    min_ranges = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_RANGE
    )
    n_ranges = max(min_ranges, math.ceil(n_rows / _MAX_ROWS_PER_RANGE))
    if n_ranges <= 1:
        return []
    sampled = sample(n_ranges * _SAMPLES_PER_RANGE / n_rows).select("term")
    terms = sorted({term for (term,) in sampled.collect()})
    step = max(len(terms) // n_ranges, 1)
    return terms[step::step][: n_ranges - 1]


class _TermSums:
    """The sorted distinct terms of a batch and their sums. Terms are copied lazily."""

    def __init__(self, batch: pa.RecordBatch):
        self._schema = batch.schema
        self._terms = batch["term"]
        ranks = pc.rank(self._terms, tiebreaker="dense").to_numpy().view(np.int64) - 1
        self._places = np.empty(ranks.max() + 1, np.int64)
        self._places[ranks] = np.arange(len(batch))
        self._sums = {}
        for name in batch.drop_columns("term").column_names:
            self._sums[name] = np.zeros_like(self._places)
            np.add.at(self._sums[name], ranks, batch[name].to_numpy())

    def __len__(self) -> int:
        return len(self._places)

    def term(self, index: int) -> str:
        return self._terms[self._places[index]].as_py()

    def rows(self, start: int, stop: int) -> pa.RecordBatch:
        sums = {name: values[start:stop] for name, values in self._sums.items()}
        terms = self._terms.take(self._places[start:stop])
        return pa.record_batch({"term": terms, **sums}, schema=self._schema)

    def chunks(self) -> Iterator[pa.RecordBatch]:
        return (
            self.rows(i, i + _ROWS_PER_CHUNK)
            for i in range(0, len(self), _ROWS_PER_CHUNK)
        )


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_batches([batch]),
        sink,
        compression="zstd",
        compression_level=_ZSTD_LEVEL,
        use_dictionary=[name for name in batch.column_names if name != "term"],
        column_encoding={"term": "DELTA_BYTE_ARRAY"},
        write_statistics=False,
        store_schema=pa.types.is_large_string(batch["term"].type),
    )
    return sink.getvalue().to_pybytes()


def _deserialize_batches(slices: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    for serialized in slices:
        yield from pq.ParquetFile(pa.BufferReader(serialized)).read(
            use_threads=False
        ).to_batches()


def _deserialize_rows(slices: list[bytes]) -> pa.RecordBatch:
    batch = concat_batches(list(_deserialize_batches(slices)))
    release_memory()
    return batch
