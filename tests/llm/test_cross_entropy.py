"""Test cross-entropy difference against Counter-based n-gram models and the SQL version."""

import math
from collections import Counter
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.cross_entropy import cross_entropy_difference
from pagesift.llm.jobs import cross_entropy_scores
from pagesift.llm.shared_counts import pack, unpack
from pagesift.llm.sql import CROSS_ENTROPY_SCORES
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    labels,
    generate_text,
    run_duckdb_query,
    read_table_rows,
)
from tests.rows import assert_same_rows, collect_rows

ROWS = [
    row | {"text": row["text"] and row["text"][:50_000]} for row in EDGE_CASE_DOCUMENTS
]
ROWS += [
    make_document(n, generate_text(n % 40, 30) + " spam!" * (n % 3)) for n in range(90)
]


def expected_scores(rows, target_ids, order):
    def extract_ngrams(text):
        words = regex.findall(r"[\pL\pN\pM]+|[^\pL\pN\pM\t-\r ]+", (text or "").lower())
        padded = ["<start>"] * (order - 1) + words + ["<end>"]
        return [tuple(padded[i : i + order]) for i in range(len(words) + 1)]

    def count_ngrams(texts):
        suffixes = [
            ngram[i:]
            for text in texts
            for ngram in extract_ngrams(text)
            for i in range(order)
        ]
        return Counter(suffixes), Counter(suffix[:-1] for suffix in suffixes)

    target = count_ngrams(row["text"] for row in rows if row["doc_id"] in target_ids)
    background = count_ngrams(row["text"] for row in rows)
    vocab_size = sum(len(ngram) == 1 for ngram in background[0])

    def compute_loss(ngram, counts, contexts, self_count):
        scale = target[1][()] / max(contexts[()], 1)
        probability = 1 / vocab_size
        for size in range(1, order + 1):
            prior = 500 if size > 1 else 0.1 * vocab_size
            suffix = ngram[-size:]
            ngram_count = counts[suffix] - self_count
            context_count = contexts[suffix[:-1]] - self_count
            probability = (scale * ngram_count + prior * probability) / (
                scale * context_count + prior
            )
        return -math.log2(probability)

    for row in rows:
        in_target = row["doc_id"] in target_ids
        target_entropy = fmean(
            compute_loss(ngram, *target, in_target)
            for ngram in extract_ngrams(row["text"])
        )
        background_entropy = fmean(
            compute_loss(ngram, *background, 1) for ngram in extract_ngrams(row["text"])
        )
        yield {
            "doc_id": row["doc_id"],
            "in_target": in_target,
            "n_tokens": len(extract_ngrams(row["text"])),
            "target_entropy": target_entropy,
            "background_entropy": background_entropy,
            "difference": target_entropy - background_entropy,
        }


@settings(deadline=None)
@given(st.lists(st.integers(0, 200) | st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize(
    ("order", "target_ids", "sizes"),
    [
        (1, [1, 2, -4], {}),
        (2, [], {}),
        (2, [*range(-5, 60, 2)], {"block_tokens": 1, "max_slices": 4}),
        (3, [*range(-5, 60, 3), 1, 999], {"block_tokens": 1}),
    ],
)
def test_edge_cases_match_reference_across_block_sizes(spark, order, target_ids, sizes):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    target_df = labels(session, [(n, 1) for n in target_ids] + [(None, 1)])
    scores_df = cross_entropy_difference(
        documents(session, ROWS, clashing=True), target_df, order, **sizes
    )
    assert_same_rows(scores_df, expected_scores(ROWS, set(target_ids), order))


def test_sample_scores_match_sql_and_rank_low_quality_below_median(spark, sample):
    rows = collect_rows(cross_entropy_scores(spark, sample.folder))
    tables = {
        t: pq.read_table(f"{sample.folder}/{t}.parquet")
        for t in ("documents", "labels")
    }
    assert_same_rows(rows, run_duckdb_query(CROSS_ENTROPY_SCORES, **tables))

    low_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample.folder, "labels")
        if not row["quality"]
    }
    median_difference = median(
        row["difference"] for row in rows if not row["in_target"]
    )
    assert all(
        row["difference"] > median_difference
        for row in rows
        if row["doc_id"] in low_quality_ids
    )
