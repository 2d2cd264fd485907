"""Count words and phrases per row within a single Arrow batch.

A ``groupBy`` would shuffle every occurrence, many times the size of the text, to aggregate data
that is already in one row. Instead, phrases stay integer-encoded until output, and each phrase
length takes one sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_CHUNK = 2**16

_Chunks = Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]


def count_phrases_per_row(
    texts: pa.ListArray,
    lengths: range,
    min_rows: int = 1,
    reach: pa.Table | None = None,
) -> _Chunks:
    """Yield ``phrase, row, occurrences`` chunks for phrases whose word count is in ``lengths``.

    Phrases of the same length are yielded in sorted order. They are extended one word at a time,
    with two pruning options: a phrase must occur in at least ``min_rows`` rows, and it must add at
    most ``more_words`` words to a ``phrase`` in the ``reach`` table, as must its prefixes.
    """
    words = texts.flatten()
    encoded = words.dictionary_encode()
    word_rank = (
        pc.rank(encoded.dictionary).take(encoded.indices).to_numpy().astype(np.int64)
        - 1
    )
    row_sizes = texts.value_lengths().to_numpy()
    row_ids = np.repeat(np.arange(len(texts)), row_sizes)
    row_ends = np.cumsum(row_sizes)[row_ids]

    starts = np.arange(len(words))
    phrase_ids = np.zeros_like(starts)
    remaining_words = np.zeros_like(starts)
    for n_words in range(1, lengths.stop):
        sort_key = (
            phrase_ids * len(encoded.dictionary) + word_rank[starts + n_words - 1]
        )
        order = np.argsort(sort_key, kind="stable")
        starts = starts[order]
        is_new_phrase = np.diff(sort_key[order], prepend=-1) != 0
        phrase_ids = np.cumsum(is_new_phrase) - 1

        group_starts = np.flatnonzero(
            is_new_phrase | (np.diff(row_ids[starts], prepend=-1) != 0)
        )
        is_frequent = np.bincount(phrase_ids[group_starts])[phrase_ids] >= min_rows
        if n_words in lengths:
            positions = starts[group_starts][is_frequent[group_starts]]
            counts = np.diff(group_starts, append=len(starts))[
                is_frequent[group_starts]
            ]
            for offset in range(0, len(positions), _ROWS_PER_CHUNK):
                chunk = slice(offset, offset + _ROWS_PER_CHUNK)
                yield _build_phrases(words, positions[chunk], n_words), row_ids[
                    positions[chunk]
                ], counts[chunk]

        can_extend = is_frequent & (starts + n_words < row_ends[starts])
        if reach is not None:
            limit_indices = pc.index_in(
                _build_phrases(words, starts[is_new_phrase], n_words), reach["phrase"]
            )
            limits = reach["more_words"].take(limit_indices).fill_null(0).to_numpy()
            remaining_words[starts] = np.maximum(
                remaining_words[starts] - 1, limits[phrase_ids]
            )
            can_extend &= remaining_words[starts] > 0
        starts = starts[can_extend]
        phrase_ids = phrase_ids[can_extend]


def sort_by_phrase(chunks: _Chunks) -> _Chunks:
    """Sort the counts by phrase across all lengths, so that each phrase follows its prefix."""
    columns = list(zip(*chunks))
    if not columns:
        return
    phrases = pa.concat_arrays(columns.pop(0))
    row_ids, counts = (np.concatenate(columns.pop(0)) for _ in range(2))
    order = pc.sort_indices(phrases).to_numpy()
    for offset in range(0, len(order), _ROWS_PER_CHUNK):
        indices = order[offset : offset + _ROWS_PER_CHUNK]
        yield phrases.take(indices), row_ids[indices], counts[indices]


def _build_phrases(words: pa.Array, starts: np.ndarray, n_words: int) -> pa.Array:
    parts = (words.take(starts + offset) for offset in range(n_words))
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type))
