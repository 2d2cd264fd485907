"""Toxicity classification by compression distance, with one zstandard dictionary per class.

A window of a few words is flagged if it compresses to fewer bytes with the toxic dictionary than
with the ordinary (non-toxic) one. Toxic documents consist mostly of ordinary words, so dictionaries
trained on full documents differ only by noise. The toxic dictionary is therefore trained on words
that discriminate toxic examples, and the ordinary one on similar words from ordinary examples
(hard negatives).
"""

from __future__ import annotations

import random
import struct
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    pmod,
    substring,
    xxhash64,
)

from pagesift.llm.texts import map_texts, broadcast_model, unused_column_name
from pagesift.llm.training import Calibration, sample_labelled_docs
from pagesift.operators.joins import shuffle_join
from pagesift.scratch import materialize
from pagesift.session import run_concurrently

_WINDOW_WORDS = 4
_PASSAGE_WINDOWS = 64
# Thresholds on the bytes the toxic dictionary saves per window. Each is one calibration feature.
_SAVINGS_THRESHOLDS = np.arange(1, 9)
_PUNCTUATION_AS_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
# zstandard stores a window uncompressed unless it shrinks, which would hide small savings.
_PADDING = b" " + b"." * 23
_TYPICAL_WINDOW_BYTES = 128
_COMPRESSION_LEVEL = 6
# Shorter matches are mostly coincidental.
_MIN_MATCH = 6

# Limits on the size and training data of each dictionary.
_DICTIONARY_BYTES = 2**17
_TRAINING_WORDS = 2**14
_TRAINING_WORD_LENGTH = 128
_TRAINING_REPEATS = 8

# A word or stem is discriminative if its toxic-to-ordinary count ratio and its log-likelihood
# ratio reach these thresholds. Each word's contribution to a stem's count is capped.
_MIN_ODDS = 2
_MIN_SURPRISE = 10
_STEM_LENGTHS = (4, 5, 6, 7)
_USES_PER_STEM = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and a calibration that maps their features to a probability."""

    toxic: bytes
    ordinary: bytes
    calibration: Calibration

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 8192
    ) -> ToxicityModel:
        """Train on the full texts of at most ``max_examples`` of ``labels`` (``doc_id, label``).

        Calibration uses a one-third holdout set, scored with dictionaries trained on the rest.
        Duplicate texts stay in the same split. The final dictionaries are trained on all examples.
        """
        is_holdout = pmod(xxhash64("text"), lit(3)) == 0
        sample = sample_labelled_docs(docs, labels, max_examples)
        examples = materialize(sample.withColumn("calibrates", is_holdout))
        context_counts = materialize(_count_word_contexts(examples))
        dictionaries, calibration = run_concurrently(
            docs.sparkSession,
            lambda: _train_dictionaries(context_counts),
            lambda: _fit_calibration(
                examples.filter("calibrates"), context_counts.filter("NOT calibrates")
            ),
        )
        return cls(*dictionaries, calibration)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the toxicity probability of each full text, in a single pass.

        Texts that are null, have no words or have no flagged window get the minimum score.
        Duplicate rows are preserved, and an existing column with the same name is replaced.
        """
        model = broadcast_model(docs.sparkSession, self)
        return docs.withColumn(
            output_col, map_texts(lambda texts: model.value._judge(texts), "double")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        score_col = unused_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(
                _CompressionScorer(self.toxic, self.ordinary).evidence(texts)
            )
        )


class _CompressionScorer:
    """Scores windows using one compressor per dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        dict_size = max(len(toxic), len(ordinary), 256)
        self._toxic = _build_compressor(toxic, dict_size)
        self._ordinary = _build_compressor(ordinary, dict_size)
        noise = random.Random(0).randbytes(_TYPICAL_WINDOW_BYTES) + _PADDING
        baseline_windows = [
            noise[len(noise) - length :] for length in range(_TYPICAL_WINDOW_BYTES)
        ]
        self._without_matches = np.append(
            _lengths(self._toxic, baseline_windows), np.inf
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return, per text and threshold, the highest log count of qualifying windows in a passage.

        Taking the maximum over passages keeps a long text from diluting a short toxic span.
        """
        max_counts = np.zeros((len(texts), len(_SAVINGS_THRESHOLDS)))
        for row, text in enumerate(texts.to_pylist()):
            bytes_saved = self.savings(_build_windows(_words(text), _WINDOW_WORDS))
            flagged = np.flatnonzero(bytes_saved >= _SAVINGS_THRESHOLDS[0])
            if len(flagged):
                cum_counts = np.cumsum(
                    np.append(0, bytes_saved[flagged])[:, None] >= _SAVINGS_THRESHOLDS,
                    axis=0,
                )
                passage_ends = np.searchsorted(flagged, flagged + _PASSAGE_WINDOWS)
                max_counts[row] = (cum_counts[passage_ends] - cum_counts[:-1]).max(
                    axis=0
                )
        return np.log1p(max_counts)

    def savings(self, windows: list[bytes]) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the ordinary one.

        Windows with no match in the toxic dictionary get 0.
        """
        raw_sizes = np.fromiter(map(len, windows), np.int64, len(windows))
        toxic_sizes = _lengths(self._toxic, windows)
        matched = np.flatnonzero(
            toxic_sizes < self._without_matches.take(raw_sizes, mode="clip")
        )
        bytes_saved = np.zeros_like(toxic_sizes)
        bytes_saved[matched] = _lengths(self._ordinary, [windows[i] for i in matched])
        bytes_saved[matched] -= toxic_sizes[matched]
        return bytes_saved


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_AS_SPACE).split()


def _build_windows(
    words: list[bytes], size: int, ending: bytes = _PADDING
) -> list[bytes]:
    """Build windows of ``size`` words. Each word gets a checksum, so full-word matches save most."""
    parts = [b""] * (2 * (len(words) + size - 1))
    parts[0 : 2 * len(words) : 2] = words
    parts[1 : 2 * len(words) : 2] = map(
        struct.Struct("<I").pack, map(zlib.crc32, words)
    )
    template = b" %b%b" * size + ending
    return [template % window for window in zip(*[iter(parts)] * (2 * size))]


def _build_compressor(dictionary: bytes, dict_size: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=dict_size,
        min_match=_MIN_MATCH,
        write_content_size=False,
    )
    # Load as raw content so both dictionaries encode literals alike and differ only in matches.
    dict_data = zstandard.ZstdCompressionDict(
        dictionary + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dict_data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


def _lengths(
    compressor: zstandard.ZstdCompressor, windows: Sequence[bytes]
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count distinct contexts (previous and next word) per word (``text``), split and class.

    Counting distinct contexts keeps duplicate documents and repeated lines from adding weight.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(map(_words, texts.to_pylist()), pa.list_(pa.string()))

    occurrences = examples.withColumn(
        "words", map_texts(tokenize, "array<string>")
    ).selectExpr(
        "label",
        "calibrates",
        """inline(transform(words, (word, at) ->
            struct(word AS text, hash(get(words, at - 1), get(words, at + 1)) AS neighbours)))""",
    )
    is_holdout_only = bool_and("calibrates").alias("calibrates")
    contexts = occurrences.groupBy("label", "text", "neighbours").agg(is_holdout_only)
    return contexts.groupBy("text", "calibrates").agg(
        expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS ordinary")
    )


def _train_dictionaries(context_counts: DataFrame) -> tuple[bytes, bytes]:
    totals = (F.sum(class_col).alias(class_col) for class_col in ("toxic", "ordinary"))
    words = materialize(context_counts.groupBy("text").agg(*totals))
    toxic = _train_dictionary(_select_toxic_words(words), "toxic")

    def matches_toxic_dictionary(texts: pa.Array) -> pa.Array:
        unigram_windows = _build_windows(texts.cast(pa.binary()).to_pylist(), 1)
        return pa.array(_CompressionScorer(toxic, b"").savings(unigram_windows) > 0)

    hard_negatives = words.filter("ordinary > toxic").filter(
        map_texts(matches_toxic_dictionary, "boolean")
    )
    return toxic, _train_dictionary(hard_negatives, "ordinary")


def _select_toxic_words(words: DataFrame) -> DataFrame:
    """Select words where the word or one of its stems is far more frequent in toxic text."""
    n_toxic, n_ordinary = (
        n or 1 for n in words.agg(F.sum("toxic"), F.sum("ordinary")).first()
    )
    stems = array_distinct(array(*(substring("text", 1, n) for n in _STEM_LENGTHS)))
    capped_counts = (
        least(class_col, lit(_USES_PER_STEM)) for class_col in ("toxic", "ordinary")
    )
    full_words = words.selectExpr("text", "text || ' ' AS key", "toxic", "ordinary")
    keyed = full_words.union(words.select("text", explode(stems), *capped_counts))
    toxic = F.sum("toxic")
    ordinary = F.sum("ordinary")

    def compute_llr_term(observed: Column, n_class: int) -> Column:
        expected = (toxic + ordinary) * (n_class / (n_toxic + n_ordinary))
        return coalesce(observed * log(observed / expected), lit(0.0))

    is_significant = (
        compute_llr_term(toxic, n_toxic) + compute_llr_term(ordinary, n_ordinary)
        >= _MIN_SURPRISE
    )
    is_discriminative = is_significant & (toxic >= _MIN_ODDS * ordinary)
    toxic_keys = (
        keyed.groupBy("key")
        .agg(is_discriminative.alias("is_telling"))
        .filter("is_telling")
    )
    matched_words = shuffle_join(
        keyed.filter("toxic > 0"), toxic_keys, "key", "left_semi"
    )
    return shuffle_join(
        words.filter("toxic > ordinary"), matched_words, "text", "left_semi"
    )


def _train_dictionary(words: DataFrame, weight_col: str) -> bytes:
    short_words = words.filter(F.length("text") <= _TRAINING_WORD_LENGTH).select(
        "text", weight_col
    )
    top_words = (
        short_words.orderBy(desc(weight_col), "text").limit(_TRAINING_WORDS).collect()
    )
    repeated = [
        word.encode()
        for n in range(_TRAINING_REPEATS)
        for word, count in top_words
        if count > n
    ]
    samples = _build_windows(repeated, 1, ending=b" ")
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=_MIN_MATCH, split_point=1.0
        )
    except zstandard.ZstdError:
        # Training fails on too few samples, so use the deduplicated samples as the dictionary.
        return b"".join(dict.fromkeys(samples))
    return dictionary.as_bytes()


def _fit_calibration(holdout: DataFrame, context_counts: DataFrame) -> Calibration:
    dictionaries = _train_dictionaries(context_counts)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_CompressionScorer(*dictionaries).evidence(texts)))

    feature_rows = holdout.select(
        "label", map_texts(extract_features, "array<double>")
    ).collect()
    # Add a synthetic all-zero negative example so nothing is rejected if the holdout is empty.
    labels, features = zip((0, [0.0] * len(_SAVINGS_THRESHOLDS)), *sorted(feature_rows))
    return Calibration.fit(np.array(features), np.array(labels))
