"""Rebatch a task's Arrow batches into runs of bounded size, regardless of row size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PAGE_BYTES = 64
_WORD_BYTES = 4


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each run at the row that brings its total size to ``limit``."""
    buffer, capacity = [], limit

    def flush() -> pa.RecordBatch:
        run = concat_batches(buffer)
        buffer.clear()
        return run

    for batch in batches:
        end_offsets, start = np.cumsum(size_fn(batch)), 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = min(
                np.searchsorted(end_offsets, start_offset + capacity) + 1, len(batch)
            )
            buffer.append(batch[start:stop])
            capacity = capacity - (end_offsets[stop - 1] - start_offset)
            start = stop
            if capacity <= 0:
                yield flush()
                capacity = limit
                release_memory()
    if buffer:
        yield flush()


def concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate record batches into a single batch."""
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def page_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate each row's size in bytes from its ``words`` list."""
    words = batch["words"]
    word_ends = np.cumsum(pc.binary_length(words.flatten()).to_numpy() + _WORD_BYTES)
    page_ends = np.append(0, word_ends)[np.cumsum(words.value_lengths().to_numpy())]
    return np.diff(page_ends, prepend=0) + _PAGE_BYTES


def release_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
