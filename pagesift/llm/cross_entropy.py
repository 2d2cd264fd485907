"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Both n-gram models use counts from all their documents, with no frequency cutoff, and stay
distributed throughout. The corpus is tokenized once into blocks of bounded size. Each block counts
its n-grams locally, gets the global totals from ``shared_counts``, and then scores its documents.
N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, monotonically_increasing_id

from pagesift.llm.shared_counts import (
    SLICES_SCHEMA,
    Shards,
    distinct,
    pack,
    assemble_totals,
    unpack,
)
from pagesift.llm.texts import (
    chunks,
    hash_words,
    remix_hashes,
    split_words,
    sanitized_text,
)
from pagesift.operators.joins import salted_join, shuffle_join
from pagesift.operators.partitioning import get_task_count
from pagesift.scratch import stage

_SYMBOLS = r"[^\pL\pN\pM\x09-\x0D\x20]+"
_END_OF_TEXT = np.uint64(0)
_SIZE_AGGREGATIONS = {
    "target_docs": "count(wanted)",
    "docs": "count(*)",
    "target_tokens": "sum(length) FILTER (WHERE wanted)",
    "tokens": "sum(length)",
}
_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, words array<long>, codes binary"
)
_SCORES_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long,"
    " target_entropy double, background_entropy double"
)


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    word_prior: float = 0.1,
    context_prior: float = 500.0,
    block_tokens: int = 1_500_000,
    max_slices: int = 2**13,
) -> DataFrame:
    """Compute each document's target cross-entropy minus its background cross-entropy.

    The target model is trained on the documents in ``target_ids`` (``doc_id``), and the background
    model on all documents. Both use the same order, smoothing and full-corpus vocabulary, and
    background counts are scaled to the target's size. Each word gets ``word_prior`` pseudocounts,
    and each context gets ``context_prior`` pseudocounts distributed according to the next lower
    order. Tokens are scored with leave-one-out counts to avoid favouring target documents.

    Tokens are lowercased alphanumeric runs, runs of other visible characters, and one end-of-text
    token, which is the only token of a null or empty text. Returns one row per input row, including
    duplicates and null IDs: ``doc_id, in_target, n_tokens``, ``target_entropy`` and
    ``background_entropy`` in bits per token, and their ``difference``. The difference is lower for
    texts closer to the target, and 0 if the target is empty. ``block_tokens`` and ``max_slices``
    only affect performance, not the result.
    """
    if min(order, block_tokens, max_slices - 1, word_prior, context_prior) <= 0:
        raise ValueError("The order, the priors and the sizes must be positive")
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    packed = texts.mapInArrow(
        lambda batches: _pack_blocks(batches, block_tokens), _BLOCK_SCHEMA
    )
    blocks = stage(packed.withColumn("block", monotonically_increasing_id()))
    membership = stage(_compute_target_membership(blocks, target_ids))
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in _SIZE_AGGREGATIONS)
    sizes = membership.selectExpr("count(*) AS blocks", *sum_exprs).first()
    models = _ModelParams(
        order=order,
        word_prior=word_prior,
        context_prior=context_prior,
        n_words=blocks.select(explode("words")).distinct().count(),
        shards=Shards.first_level(
            max(sizes.blocks, get_task_count(docs.sparkSession)), max_slices
        ),
        n_docs={"target": sizes.target_docs, "background": sizes.docs},
        n_tokens={"target": sizes.target_tokens, "background": sizes.tokens},
    )

    labelled_blocks = shuffle_join(
        blocks, membership.select("block", "target_rows"), "block"
    )
    shard_totals = models.shards.answers(
        labelled_blocks.mapInArrow(models.count, SLICES_SCHEMA)
    )
    grouped = labelled_blocks.groupBy("block").cogroup(shard_totals.groupBy("sender"))
    scores = grouped.applyInArrow(
        lambda block, counts: models.score(block, counts), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "difference", col("target_entropy") - col("background_entropy")
    )


@dataclass(frozen=True)
class _Block:
    """An unpacked block of documents with its sorted, distinct n-gram keys.

    ``key_at[n - 1, i]`` is the index in ``keys`` of the n-gram that ends at token ``i``.
    """

    lengths: np.ndarray
    starts: np.ndarray
    in_target: np.ndarray
    keys: np.ndarray
    key_at: np.ndarray

    @classmethod
    def unpack(cls, row: pa.RecordBatch | pa.Table, order: int) -> _Block:
        lengths, vocab, target_rows = (
            row[name][0].values.to_numpy()
            for name in ("lengths", "words", "target_rows")
        )
        starts = np.cumsum(lengths) - lengths
        ngrams = np.tile(
            vocab.view(np.uint64)[unpack(row["codes"][0].as_py())], (order, 1)
        )
        for context_length in range(1, order):
            contexts = np.roll(ngrams[context_length - 1], 1)
            contexts[starts] = _END_OF_TEXT
            ngrams[context_length] += remix_hashes(contexts + np.uint64(context_length))
        keys, key_indices = distinct(ngrams.ravel())
        in_target = np.isin(np.arange(len(lengths)), target_rows)
        return cls(lengths, starts, in_target, keys, key_indices.reshape(order, -1))


@dataclass(frozen=True)
class _ModelParams:
    """Hyperparameters and corpus statistics for both models. N-gram counts stay in the shards."""

    order: int
    word_prior: float
    context_prior: float
    n_words: int
    shards: Shards
    n_docs: dict[str, int]
    n_tokens: dict[str, int]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's target and background n-gram counts, sliced by shard."""
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield from self._slices(row).to_batches()

    def score(self, row: pa.Table, shard_totals: pa.Table) -> pa.Table:
        """Score one block's documents using the global counts returned by the shards."""
        block = _Block.unpack(row, self.order)
        target_counts, all_counts = assemble_totals(shard_totals, len(block.keys)).T
        scores = {
            "doc_id": row["doc_ids"][0].values,
            "in_target": block.in_target,
            "n_tokens": block.lengths,
        }
        in_target = np.repeat(block.in_target, block.lengths)
        for model, counts, in_train in (
            ("target", target_counts, in_target),
            ("background", all_counts, 1),
        ):
            losses = self._losses(model, block, counts, in_train)
            scores[f"{model}_entropy"] = (
                np.add.reduceat(losses, block.starts) / block.lengths
            )
        return pa.table(scores)

    def _slices(self, row: pa.RecordBatch) -> pa.Table:
        block = _Block.unpack(row, self.order)
        indices = (
            block.key_at[:, np.repeat(block.in_target, block.lengths)],
            block.key_at,
        )
        counts = np.column_stack(
            [np.bincount(ix.ravel(), None, len(block.keys)) for ix in indices]
        )
        block_id = row["block"].to_numpy()
        routing_hash = remix_hashes(remix_hashes(block_id.view(np.uint64)))
        return self.shards.slices(
            block_id.item(), routing_hash.item(), block.keys, counts
        )

    def _losses(
        self, model: str, block: _Block, counts: np.ndarray, in_train: np.ndarray
    ) -> np.ndarray:
        """Return per-token log loss in bits. ``in_train`` flags the model's training tokens."""
        scale = self.n_tokens["target"] / max(self.n_tokens[model], 1)
        prob = 1 / self.n_words
        prior = self.word_prior * self.n_words
        context_freq = self.n_tokens[model]
        for key_indices in block.key_at:
            freq = counts[key_indices]
            prob = (scale * (freq - in_train) + prior * prob) / (
                scale * (context_freq - in_train) + prior
            )
            # The context is the (n-1)-gram ending at the previous token, or the document start.
            context_freq = np.roll(freq, 1)
            prior = self.context_prior
            context_freq[block.starts] = self.n_docs[model]
        return -np.log2(prob)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in batches:
        for rows in chunks(batch["text"]):
            lengths, tokens = _tokenize(batch["text"][rows])
            buffer.append((batch["doc_id"][rows].to_pylist(), lengths, tokens))
            n_tokens += len(tokens)
            if n_tokens >= block_tokens:
                yield _pack_block(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield _pack_block(buffer)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each text and a flat array of all token hashes."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _SYMBOLS, r" \0 ")
    row_indices, word_ids, vocab = split_words(normalized)
    tokens = np.full(len(word_ids) + len(texts), _END_OF_TEXT)
    tokens[np.arange(len(word_ids)) + row_indices] = hash_words(vocab)[word_ids]
    return np.bincount(row_indices, minlength=len(texts)) + 1, tokens


def _pack_block(parts: list[tuple[list, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Dictionary-encode a block into one row, with the vocabulary in descending frequency order."""
    ids, lengths, tokens = zip(*parts)
    vocab, token_ids = distinct(np.concatenate(tokens).view(np.int64))
    frequency_order = np.argsort(-np.bincount(token_ids), kind="stable")
    arrays = {
        "doc_ids": pa.array([doc_id for part in ids for doc_id in part], pa.int64()),
        "lengths": np.concatenate(lengths),
        "words": vocab[frequency_order],
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(flat)], flat)
        for name, flat in arrays.items()
    }
    return pa.record_batch(
        row | {"codes": [pack(frequency_order.argsort()[token_ids])]}
    )


def _compute_target_membership(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return each block's target row positions and its document and token counts per model."""
    docs = blocks.selectExpr(
        "block", "posexplode(arrays_zip(doc_ids, lengths))"
    ).selectExpr("block", "pos", "col.doc_ids AS doc_id", "col.lengths AS length")
    targets = target_ids.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS wanted"
    ).distinct()
    return (
        salted_join(docs, targets, "doc_id", "left")
        .groupBy("block")
        .agg(
            F.expr("collect_list(pos) FILTER (WHERE wanted) AS target_rows"),
            *(F.expr(f"{expr} AS {name}") for name, expr in _SIZE_AGGREGATIONS.items()),
        )
    )
