"""Repartition stored postings, which are sorted by term, by page id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, split

from pagesift.index.runs import release_memory, rebatch_by_size
from pagesift.operators.partitioning import shard_by_hash

_RUN_BYTES = 48 * 2**20
_ROW_BYTES = 64
# Safe as a delimiter because terms never contain a newline.
_SEPARATOR = "\n"


def shard_with_packed_terms(term_pages: DataFrame) -> DataFrame:
    """Shard rows by ``id`` with ``shard_by_hash``, packing terms to reduce the shuffle size.

    An id is several times longer than a word, so rows in a run that differ only in ``term`` are
    packed into one row before the shuffle and exploded afterwards.
    """
    columns = term_pages.columns
    group_columns = term_pages.drop("term").columns

    def estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["term"]).to_numpy() + _ROW_BYTES

    def pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in rebatch_by_size(batches, estimate_row_sizes, _RUN_BYTES):
            groups = pa.Table.from_batches([run]).group_by(
                group_columns, use_threads=False
            )
            term_lists = groups.aggregate([("term", "list")])
            terms = pc.binary_join(
                term_lists["term_list"], pa.scalar(_SEPARATOR, run["term"].type)
            )
            yield from term_lists.append_column("term", terms).select(
                columns
            ).to_batches()
        release_memory()

    packed_df = shard_by_hash(
        term_pages.mapInArrow(pack_terms, term_pages.schema), "id"
    )
    return packed_df.withColumn("term", explode(split("term", _SEPARATOR)))
