"""Tests that pruned ranking exactly matches exhaustive top-k while scoring fewer pairs."""

import random

import pytest

from pagesift import ScanIndex
from pagesift.operators.ranking import DIRECT_PAIRS_SETTING, BM25Ranker
from pagesift.operators.search import rank_pages, search_as_owner
from pagesift.plans.search import top_hits
from tests.builders import frame, make_page
from tests.rows import assert_same_rows


def generate_random_text(rng, max_common, max_rare):
    common_terms = rng.choices(
        ["engine", "report", "page"], k=rng.randint(0, max_common)
    )
    return " ".join(
        common_terms
        + [f"r{rng.randrange(1500)}" for _ in range(rng.randint(0, max_rare))]
    )


@pytest.mark.parametrize(
    "search",
    [
        lambda index, requests: rank_pages(index, requests, ["body", "title"], 3),
        search_as_owner,
    ],
    ids=["two fields", "own pages"],
)
def test_pruning_preserves_results_for_queries_sharing_common_terms(spark, search):
    rng = random.Random(1)
    pages = [
        make_page(
            "a",
            n,
            generate_random_text(rng, 3, 4),
            title=generate_random_text(rng, 1, 1),
            user_id=n % 3,
        )
        for n in range(2000)
    ]
    requests = [
        {"request_id": n, "user_id": n % 4, "text": generate_random_text(rng, 2, 2)}
        for n in range(600)
    ]

    def run_search(max_direct_pairs):
        session = spark.newSession()
        session.conf.set(DIRECT_PAIRS_SETTING, max_direct_pairs)
        index = ScanIndex(frame(session, "indexed_pages", pages))
        return search(index, frame(session, "search_requests", requests))

    assert_same_rows(run_search(0), run_search(10**12))


def test_pruning_skips_scoring_most_pairs(spark, large_sample, monkeypatch):
    compute_scores = BM25Ranker._scores
    scored_counts = []

    def scores_spy(self, matches):
        scored_counts[-1] += matches.count()
        return compute_scores(self, matches)

    def run_search(max_direct_pairs):
        session = spark.newSession()
        session.conf.set(DIRECT_PAIRS_SETTING, max_direct_pairs)
        scored_counts.append(0)
        return top_hits(session, large_sample.folder)

    monkeypatch.setattr(BM25Ranker, "_scores", scores_spy)
    assert_same_rows(run_search(0), run_search(10**12))
    assert scored_counts[0] < 0.4 * scored_counts[1]
