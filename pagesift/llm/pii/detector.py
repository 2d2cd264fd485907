"""PII detection and redaction using strict rules and a boosted-tree span classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from pagesift.llm.pii.boosting import BoostedTrees
from pagesift.llm.pii.features import extract_features
from pagesift.llm.pii.spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_certain_spans,
)
from pagesift.llm.texts import map_texts, broadcast_model
from pagesift.llm.training import Calibration
from pagesift.operators.partitioning import repartition_by_keys

# (kind, start, end, matched by the strict rules, probability)
Finding = tuple[str, int, int, bool, float]

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, certain: boolean, score: double>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    zip(
        ("kind", "start", "end", "certain", "score"),
        (pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.float64()),
    )
)
_CANDIDATES_PER_BATCH = 8192


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII as strict rule matches plus candidates scoring above their kind's threshold."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        precision: float = 0.98,
        max_candidates: int = 40_000,
        n_trees: int = 50,
        depth: int = 6,
    ) -> PiiDetector:
        """Train on ``text`` and its ground-truth ``spans`` (``kind, start, end``).

        At most ``max_candidates`` candidates are sampled by hash. Candidates from 75% of the texts
        train the trees. The rest are held out for calibration and to select each kind's threshold:
        the lowest probability, at least 0.5, at which the accepted spans reach ``precision``.
        """
        texts = annotated.select(
            "text", "spans", xxhash64("text").alias("draw")
        ).dropna()
        schema = "draw long, n long, kind string, label boolean, features array<long>"
        labelled = repartition_by_keys(texts, "draw").mapInArrow(
            _label_candidates, schema
        )
        sample = labelled.orderBy("draw", "n").limit(max_candidates).toArrow()
        if not len(sample):
            raise ValueError("The annotated texts hold no candidate to learn from")
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
        )
        kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()
        holdout = sample["draw"].to_numpy() % 4 == 0

        trees = BoostedTrees.fit(features[~holdout], labels[~holdout], n_trees, depth)
        margins, kinds, labels = (
            trees.margins(features[holdout])[:, None],
            kinds[holdout],
            labels[holdout],
        )
        calibration = Calibration.fit(margins, labels)
        scores = calibration(margins)
        thresholds = {
            kind: _select_threshold(
                scores[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def find(self, docs: DataFrame, column: str = "spans") -> DataFrame:
        """Add an array of the spans (``kind, start, end, certain, score``) in each full text.

        Offsets are in code points. Spans are sorted by kind, in ``KINDS`` order, then by start.
        Strict rule matches are always kept. Overlapping candidates are resolved by highest score,
        then longest span, then earliest start. Null or empty texts have no spans. Duplicate rows
        are preserved, an existing ``column`` is replaced, and no shuffle is needed.
        """
        detector = broadcast_model(docs.sparkSession, self)

        def detect_spans(texts: pa.Array) -> pa.Array:
            findings = detector.value._findings(texts)
            return pa.array(
                [findings.get(row, []) for row in range(len(texts))],
                pa.list_(_FINDING_ARROW_TYPE),
            )

        return docs.withColumn(column, map_texts(detect_spans, _FINDINGS_SCHEMA))

    def redact(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and take the kind of the first. Texts without PII, including
        nulls, are left unchanged.
        """
        detector = broadcast_model(docs.sparkSession, self)

        def redact_texts(texts: pa.Array) -> pa.Array:
            redacted: list[str | None] = [None] * len(texts)
            for row, findings in detector.value._findings(texts).items():
                redacted[row] = (
                    _redact_text(texts[row].as_py(), findings) if findings else None
                )
            return pa.array(redacted, pa.string())

        return docs.withColumn(
            column, coalesce(map_texts(redact_texts, "string"), "text")
        )

    def _findings(self, texts: pa.Array) -> dict[int, list[Finding]]:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        texts_by_row = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
        accepted: dict[int, list[Finding]] = {row: [] for row in texts_by_row}
        candidates = (
            (row, span)
            for row, text in texts_by_row.items()
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            features = np.array(
                [extract_features(texts_by_row[row], span) for row, span in batch]
            )
            scores = self.calibration(self.trees.margins(features)[:, None])
            for (row, span), score in zip(batch, scores.tolist()):
                if score > self.thresholds[span[0]]:
                    accepted[row].append((*span, False, score))
        return {
            row: _resolve_overlaps(text, accepted[row])
            for row, text in texts_by_row.items()
        }


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_spans(text: str, spans: list[dict], draw: int) -> Iterator[dict]:
        true_spans: set[Span] = {
            (span["kind"], span["start"], span["end"]) for span in spans if span
        }
        for n, span in enumerate(find_candidate_spans(text)):
            features = list(map(int, extract_features(text, span)))
            yield {
                "draw": draw,
                "n": n,
                "kind": span[0],
                "label": span in true_spans,
                "features": features,
            }

    rows = (
        row
        for batch in batches
        for doc in batch.to_pylist()
        for row in label_spans(**doc)
    )
    while batch_rows := list(islice(rows, _CANDIDATES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, that achieves ``precision``.

    Precision only improves when a false positive is excluded, so other scores need not be tried.
    """
    thresholds = [0.5, *np.unique(scores[~labels & (scores > 0.5)]).tolist()]
    return next(
        t
        for t in thresholds
        if labels[scores > t].sum() >= precision * (scores > t).sum()
    )


def _resolve_overlaps(text: str, accepted: list[Finding]) -> list[Finding]:
    """Return strict rule matches plus the best disjoint candidates they do not fully cover."""
    findings = [(*span, True, 1.0) for span in find_certain_spans(text)]
    is_certain, is_selected = np.zeros((2, len(text)), bool)
    for _, start, end, _, _ in findings:
        is_certain[start:end] = True
    for finding in sorted(accepted, key=lambda f: (-f[4], f[1] - f[2], f[1])):
        span_slice = slice(finding[1], finding[2])
        if not is_selected[span_slice].any():
            is_selected[span_slice] = True
            if not is_certain[span_slice].all():
                findings.append(finding)
    return sorted(findings, key=lambda f: (KINDS.index(f[0]), f[1], f[2]))


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, offset = [], 0
    for kind, start, end, _, _ in sorted(findings, key=lambda f: (f[1], -f[2])):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
