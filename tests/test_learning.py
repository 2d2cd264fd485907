"""Tests that check learned and approximate results against invariants rather than fixed rows."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from pagesift.learning.confusions import learn_ocr_confusions
from pagesift.learning.related import profiles, find_related_terms
from pagesift.learning.tags import (
    TagModel,
    document_tags,
    document_terms,
    train_and_predict_tags,
)
from pagesift.plans.inputs import read_text_pages
from pagesift.plans.reports import approx_frequent_phrases
from tests.brute_force import text
from tests.builders import frame, make_page, update
from tests.rows import assert_same_rows, collect_rows


def compute_tfidf_vectors(pages):
    counts = defaultdict(Counter)
    for row in pages:
        counts[row["uri"]].update(text.terms(row["body"]))
    counts = {uri: terms for uri, terms in counts.items() if terms}
    doc_freq = Counter(term for terms in counts.values() for term in terms)
    return {
        uri: l2_normalize(
            {t: n * math.log(1 + len(counts) / doc_freq[t]) for t, n in terms.items()}
        )
        for uri, terms in counts.items()
    }


def l2_normalize(vector):
    norm = math.hypot(*vector.values())
    return {term: weight / norm for term, weight in vector.items()}


def validate_clusters(rows, pages):
    """Check similarities and convergence, and return the distinct vector count per cluster."""
    vectors = compute_tfidf_vectors(pages)
    assert sorted(row["uri"] for row in rows) == sorted(vectors)
    sums = defaultdict(Counter)
    distinct_vectors = defaultdict(set)
    for row in rows:
        sums[row["cluster"]].update(vectors[row["uri"]])
        distinct_vectors[row["cluster"]].add(frozenset(vectors[row["uri"]].items()))
    centroids = {cluster_id: l2_normalize(total) for cluster_id, total in sums.items()}

    n_converged = 0
    for row in rows:
        vector = vectors[row["uri"]]
        cosines = {
            n: sum(w * centroid.get(t, 0) for t, w in vector.items())
            for n, centroid in centroids.items()
        }
        assert row["n_terms"] == len(vector)
        assert row["similarity"] == pytest.approx(cosines[row["cluster"]], abs=1e-8)
        n_converged += max(cosines.values()) <= row["similarity"] + 0.01
    assert n_converged >= 0.95 * len(rows)
    return {
        cluster_id: len(members) for cluster_id, members in distinct_vectors.items()
    }


def tags_by_document(archive):
    return {
        uri: {
            t.strip(" ").lower()
            for row in pages
            for t in row["tag"] or []
            if t is not None
        }
        - {""}
        for uri, pages in archive.documents.items()
    }


def validate_tag_proposals(rows, tags):
    """Check that each non-training document gets a known tag, and return training tag counts."""
    train_uris = {
        u
        for u in tags
        if tags[u] and hashlib.md5(u.encode()).hexdigest()[0] not in "012"
    }
    tag_counts = Counter(tag for uri in train_uris for tag in tags[uri])
    expected = [
        {
            "uri": uri,
            "held_out": bool(tags[uri]),
            "predicted_tag": tag_counts.__contains__,
        }
        for uri in tags.keys() - train_uris
    ]
    assert_same_rows(rows, expected)
    return tag_counts


def test_tag_predictions_beat_most_frequent_tag_baseline(spark, large_sample, tmp_path):
    tags = tags_by_document(large_sample)
    rows = collect_rows(
        train_and_predict_tags(
            read_text_pages(spark, large_sample.folder), f"{tmp_path}/model"
        )
    )
    ((most_frequent_tag, _),) = validate_tag_proposals(rows, tags).most_common(1)

    held_out = [row for row in rows if row["held_out"]]
    n_correct = sum(row["predicted_tag"] in tags[row["uri"]] for row in held_out)
    assert n_correct >= 3 * sum(
        most_frequent_tag in tags[row["uri"]] for row in held_out
    )
    report = [{"n_held_out": len(held_out), "accuracy": n_correct / len(held_out)}]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/model/evaluation"), report)

    unseen_df = frame(
        spark,
        "indexed_pages",
        [make_page("new", 1, "tenant rent deposit"), make_page("blank", 1, "")],
    )
    predictions = TagModel(spark, f"{tmp_path}/model").predict(
        document_terms(unseen_df)
    )
    assert dict(predictions.collect()) == {"new": "lease", "blank": most_frequent_tag}


def test_tag_predictions_on_edge_cases_with_salted_joins(large_spark, odd, tmp_path):
    predictions = train_and_predict_tags(
        read_text_pages(large_spark, odd.folder), f"{tmp_path}/model"
    )
    validate_tag_proposals(collect_rows(predictions), tags_by_document(odd))


def test_learns_tag_that_only_cooccurs_with_other_tags(spark, tmp_path):
    pages = [
        make_page(f"r{n}", 1, "rudder", tag=["boat", f"year{n % 3}"]) for n in range(30)
    ]
    pages += [make_page(f"o{n}", 1, "other", tag=[f"year{n % 3}"]) for n in range(300)]
    train_df = frame(spark, "indexed_pages", pages)
    model = TagModel.learn(
        document_terms(train_df), document_tags(train_df), f"{tmp_path}/model"
    )
    unseen_df = frame(spark, "indexed_pages", [make_page("new", 1, "rudder")])
    assert dict(model.predict(document_terms(unseen_df)).collect()) == {"new": "boat"}


def test_learns_ocr_confusions_from_rescans_of_unindexed_page(spark):
    # Synthetic OCR output with injected errors.
    correct_text = (
        "the modern meter in the old hall was read by the clerk at nine today"
    )
    ocr_outputs = enumerate(
        [correct_text, correct_text.replace("old", "0ld"), correct_text]
    )
    updates = frame(
        spark, "page_updates", [update(n, "a", 1, body, n) for n, body in ocr_outputs]
    )
    (confusion,) = collect_rows(
        learn_ocr_confusions(frame(spark, "indexed_pages", []), updates)
    )
    assert (
        confusion["intended"],
        confusion["misread"],
        confusion["n_misreadings"],
    ) == ("o", "0", 1)


def test_detects_injected_ocr_errors(spark):
    # Synthetic OCR output with injected errors.
    correct_text = (
        "the modern meter in the old hall was read by the clerk at nine today"
    )
    pages = [make_page("a", page_number, correct_text) for page_number in range(4)]
    pages.append(make_page("a", 4, correct_text.replace("modern", "rnodern")))
    rescans = [
        (0, correct_text.replace("meter", "rneter")),
        (0, correct_text.replace("meter", "rneter")),
        (1, correct_text.replace("old", "0ld").replace("clerk", "auditor")),
        (2, "the modem meter is quite another page with other words on it"),
        (3, ""),
        (4, correct_text),
        (9, "a page that is new"),
    ]
    updates = [
        update(n, "a", page_number, body, n)
        for n, (page_number, body) in enumerate(rescans)
    ]
    confusions = learn_ocr_confusions(
        frame(spark, "indexed_pages", pages), frame(spark, "page_updates", updates)
    )
    assert_same_rows(
        confusions,
        [
            dict(
                intended="m",
                misread="rn",
                n_misreadings=2,
                n_words=2,
                n_chances=10,
                rate=0.2,
            ),
            dict(
                intended="o",
                misread="0",
                n_misreadings=1,
                n_words=1,
                n_chances=18,
                rate=1 / 18,
            ),
        ],
    )


def test_related_terms_belong_to_same_synthetic_topic(spark):
    rng = random.Random(1)
    topics = [
        [f"{name}{n}" for n in range(12)]
        for name in ("wing", "rent", "soil", "volt", "exam")
    ]
    common_terms = [f"any{n}" for n in range(12)]
    bodies = [
        " ".join(rng.choices(topics[n % 5] + common_terms, k=40)) for n in range(600)
    ]
    bodies += ["wing0 rent0"] * 300 + ["", "the"]
    pages = frame(
        spark,
        "indexed_pages",
        [make_page("a", n, body) for n, body in enumerate(bodies)],
    )

    related = defaultdict(set)
    for row in collect_rows(find_related_terms(pages, size=5)):
        related[row["term"]].add(row["related"])
    for words in topics:
        assert all(
            len(related[w]) == 5 and related[w] <= set(words) - {w} for w in words
        )


def test_non_cooccurring_synonyms_are_related_by_exact_cosine_similarity(spark):
    rng, bodies = random.Random(1), []
    for n in range(3000):
        context = [f"near{n % 5}x{k}" for k in rng.sample(range(40), 8)]
        bodies.append(" ".join([*context[:4], f"word{n % 5}v{n % 2}", *context[4:]]))
    pages = frame(
        spark,
        "indexed_pages",
        [make_page("a", n, body) for n, body in enumerate(bodies)],
    )
    vectors = defaultdict(Counter)
    for row in collect_rows(profiles(pages)):
        vectors[row["term"]][row["context"]] = row["weight"]

    rows = collect_rows(find_related_terms(pages))
    closest = {row["term"]: row["related"] for row in rows if row["rank"] == 1}
    assert all(closest[f"word{n}v0"] == f"word{n}v1" for n in range(5))
    for row in rows:
        a, b = l2_normalize(vectors[row["term"]]), l2_normalize(vectors[row["related"]])
        exact_cosine = sum(a[context] * b[context] for context in a.keys() & b.keys())
        assert row["similarity"] == pytest.approx(exact_cosine, abs=1e-6)


@pytest.mark.parametrize("session_fixture", ["spark", "large_spark"])
def test_related_terms_match_brute_force_for_frequent_contexts(
    request, monkeypatch, session_fixture
):
    # Synthetic profiles with over 100 terms per context, ties, and terms with under ten neighbors.
    rng = random.Random(1)
    vectors = {
        f"t{n}": {f"c{k}": rng.uniform(1, 3) for k in rng.sample(range(12), 1 + n % 8)}
        for n in range(300)
    }
    vectors |= {f"same{n}": {f"c{k}": 1 for k in range(12)} for n in range(15)}
    vectors |= {f"rare{n}": {"remote": 1} for n in range(3)}
    vectors = {term: l2_normalize(vector) for term, vector in vectors.items()}
    profiles_df = request.getfixturevalue(session_fixture).createDataFrame(
        [
            (term, c, w, len(vector))
            for term, vector in vectors.items()
            for c, w in vector.items()
        ],
        "term string, context string, weight double, n_contexts long",
    )
    monkeypatch.setattr("pagesift.learning.related.profiles", lambda _: profiles_df)

    expected = []
    for term, a in vectors.items():
        neighbors = [
            (-round(sum(a[c] * b[c] for c in shared), 6), other, len(shared))
            for other, b in vectors.items()
            if other != term and (shared := a.keys() & b.keys())
        ]
        expected += [
            dict(
                term=term,
                rank=rank,
                related=other,
                similarity=-neg_similarity,
                n_shared=n_shared,
            )
            for rank, (neg_similarity, other, n_shared) in enumerate(
                sorted(neighbors)[:10], 1
            )
        ]
    assert_same_rows(find_related_terms(profiles_df), expected)


def test_frequent_phrase_counts_are_within_error_bounds(spark, large_sample):
    n_pages = len(large_sample.pages)
    exact_counts = Counter()
    for row in large_sample.pages:
        exact_counts.update(
            {phrase for _, n, phrase in text.shingles(row["body"]) if n > 1}
        )
    rows = collect_rows(approx_frequent_phrases(spark, large_sample.folder))

    assert {row["phrase"] for row in rows} >= {
        p for p, n in exact_counts.items() if n >= 0.005 * n_pages
    }
    for row in rows:
        assert exact_counts[row["phrase"]] >= 0.004 * n_pages
        assert abs(exact_counts[row["phrase"]] - row["approx_pages"]) <= 0.001 * n_pages
        assert row["n_words"] == len(row["phrase"].split())
