"""Test strict PII rules against reference regexes, and the tree model's additional detections.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.jobs import personal_data_spans
from pagesift.llm.pii import PiiDetector, made_up_examples
from pagesift.llm.pii.spans import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_certain_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.rows import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [*"a@.-+ ()é:\n1", "0", "255", "256", "0001", "1.2.3.4", " dot "]
TEXT_FRAGMENTS += ["4111111111111111", "+4930123"]
FUZZ_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(made_up_examples(spark))


@settings(deadline=None, max_examples=2000)
@given(FUZZ_TEXTS)
def test_strict_rules_match_reference_and_prefilter_misses_no_spans(text):
    assert find_certain_spans(text) == find_expected_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not [
        *find_certain_spans(text),
        *find_candidate_spans(text),
    ]


@pytest.mark.parametrize(
    "unit", [*"a1", "a.", "1.", "@a", "a dot ", "+1 ", "AB12", "1:", " at "]
)
def test_adversarial_input_takes_linear_time(unit):
    text = unit * (100_000 // len(unit)) + " @ 1"
    start = time.process_time()
    find_certain_spans(text), list(find_candidate_spans(text))
    assert time.process_time() - start < 5


def test_pii_spans_match_reference_on_sample(spark, sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample.folder, "documents")
    }
    rows = collect_rows(personal_data_spans(spark, sample.folder))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        spans = find_expected_pii_spans(texts[row["doc_id"]])
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_RULES
        )
        assert set(span_strings) <= set(row["spans"].split(","))
        assert span_strings or not row["spans"] or "555-" in texts[row["doc_id"]]


def test_tree_model_detects_most_spans_missed_by_rules(spark, detector):
    rows = collect_rows(detector.find(made_up_examples(spark, 1000, seed=1), "found"))

    def get_spans(column, predicate=bool):
        return {
            (index, span["kind"], span["start"], span["end"])
            for index, row in enumerate(rows)
            for span in filter(predicate, row[column])
        }

    missed_by_rules = get_spans("spans") - get_spans(
        "found", lambda span: span["certain"]
    )
    model_spans = get_spans("found", lambda span: not span["certain"])
    assert len(model_spans & missed_by_rules) >= 0.95 * len(model_spans)
    assert len(model_spans & missed_by_rules) >= 0.9 * len(missed_by_rules) > 500


def test_redaction_uses_format_and_context(spark, detector):
    redactions = {
        "📎 write to jo.x@mail.example, from 10.0.0.1.": "📎 write to [EMAIL], from [IP].",
        "reach kim [at] example [dot] org today": "reach [EMAIL] today",
        "so +1 (269) 555-0196 4111111111111111 then": "so [PHONE] [CARD] then",
        "please call 4155550134 soon": "please call [PHONE] soon",
        "or try (415) 555-0134 instead": "or try [PHONE] instead",
        "SSN: 219-29-9999": "SSN: [SSN]",
        "paid with 3782 822463 10005 there": "paid with [CARD] there",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "seen at 2001:db8::8a2e:370:7334 twice": "seen at [IP] twice",
    }
    non_pii_texts = (
        "your order 4155550134 has left",
        "held on 2024-07-14 at 12:30:45, as in 1990-2005",
        "ISBN 978-3-16-148410-0 costs 1,234,567.89",
        "commit 0641917ea4e9feb9cda83477b57ac2654884f485",
    )
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    docs = documents(spark, (make_document(0, text) for text in expected))
    assert (
        dict(detector.redact(docs, "clean").select("text", "clean").collect())
        == expected
    )


def test_edge_case_documents_are_unchanged(spark, detector):
    docs = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True).selectExpr(
        "*", "1 AS spans"
    )
    result_df = detector.find(detector.redact(docs))
    assert_same_rows(
        result_df,
        [row | {"spans": []} for row in add_conflicting_columns(EDGE_CASE_DOCUMENTS)],
    )


def test_redacts_pii_at_end_of_long_text(spark, detector):
    docs = documents(spark, [make_document(1, "word " * 500_000 + "a@b.example")])
    assert detector.redact(docs).first().text.endswith("word [EMAIL]")


def test_fit_rejects_examples_without_candidates(spark):
    with pytest.raises(ValueError, match="no candidate"):
        PiiDetector.fit(made_up_examples(spark, 0))
