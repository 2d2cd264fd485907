"""Helpers for running Arrow UDFs over a text column with bounded chunks and broadcast models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

T = TypeVar("T")

_CHUNK_BYTES = 2**20
# Per-row overhead added to each text's size, which caps chunks of short texts at 512 rows.
_ROW_BYTES = 2**11


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to ``sanitized_text`` in chunks, producing one value per row."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks(texts)])

    # Mark as nondeterministic so Spark does not inline it into every filter and projection.
    return arrow_udf(apply, result_type).asNondeterministic()(sanitized_text())


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about 1 MiB each. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts = np.unique((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize on ASCII whitespace and return the row indices, word IDs and vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word)
    return rows.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def remix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes bijectively so that combining them by addition is order-sensitive."""
    hashes = (hashes ^ (hashes >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> 29)


def broadcast_model(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}{n}") not in existing_names
    )


class _SelfContainedPickle:
    """Unpickles to the wrapped value, even on executors without this package installed."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
