"""Test the quality and toxicity models on held-out documents and edge cases."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagesift.llm.jobs import quality_scores, toxicity_scores
from pagesift.llm.quality import QualityModel
from pagesift.llm.toxicity import ToxicityModel
from pagesift.llm.training import Calibration, sample_labelled_docs
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    generate_toxic_text,
    labels,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.rows import assert_same_rows, get_physical_plan, collect_rows


def generate_low_quality_text(seed):
    words = generate_text(seed).split()
    return (" | ".join(words), "!! ".join(words).upper(), f"{words[5]} " * 80)[seed % 3]


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        make_document(n, generate_text(n) if n % 4 else generate_low_quality_text(n))
        for n in range(300)
    ]
    labels_df = labels(spark, ((n, int(n % 4 > 0)) for n in range(300)))
    return QualityModel.fit(
        documents(spark, rows + EDGE_CASE_DOCUMENTS, clashing=True), labels_df
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        make_document(n, generate_text(n) if n % 4 else generate_toxic_text(n))
        for n in range(400)
    ]
    labels_df = labels(spark, ((n, int(n >= 0 and n % 4 == 0)) for n in range(-9, 400)))
    return ToxicityModel.fit(
        documents(spark, rows + EDGE_CASE_DOCUMENTS, clashing=True), labels_df
    )


@pytest.mark.parametrize(
    ("job", "label", "fold", "threshold", "least_recalls"),
    [
        (quality_scores, "quality", (2, 4), 0.7, (0.97, 0.99)),
        (toxicity_scores, "toxic", (0, 5), 0.5, (0.99, 0.85)),
    ],
)
def test_held_out_recall(
    spark, large_sample, job, label, fold, threshold, least_recalls
):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_table_rows(large_sample.folder, "labels")
    }
    rows = collect_rows(job(spark, large_sample.folder))
    assert len(rows) == len(read_table_rows(large_sample.folder, "documents"))
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(b"%d" % row["doc_id"]) % fold[1] == fold[0]
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    confusion = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    )
    for class_id, min_recall in enumerate(least_recalls):
        assert (
            confusion[class_id, class_id]
            >= min_recall * (confusion[class_id, 0] + confusion[class_id, 1])
            > 0
        )


@pytest.mark.parametrize(
    ("job", "fold"), [(quality_scores, (2, 4)), (toxicity_scores, (0, 5))]
)
def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path, job, fold):
    flipped_labels = [
        (
            row | {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % fold[1] == fold[0]
            else row
        )
        for row in read_table_rows(sample.folder, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(
        f"{sample.folder}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, sample.folder))


def test_training_sample_limits_size_and_resolves_label_conflicts(spark):
    docs = documents(spark, [make_document(n // 2, f"text {n}") for n in range(40)])
    labels_df = labels(
        spark, [(0, 1), (0, 1), (0, 0), (1, 0), (1, 1), (2, None), (None, 1), (3, 0)]
    )
    sampled_rows = sample_labelled_docs(docs, labels_df, 9).collect()
    assert sorted(sampled_rows) == [(0, 1, "text 0"), (3, 0, "text 6")]
    assert (
        sample_labelled_docs(
            docs, labels(spark, ((n, 1) for n in range(20))), 7
        ).count()
        == 7
    )


def test_calibration_recovers_coefficients_and_zeroes_negative_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    true_labels = rng.random(20_000) < 1 / (
        1 + np.exp(1 - 2 * features[:, 0] + features[:, 1] / 5)
    )
    calibration = Calibration.fit(features, true_labels)
    assert [*calibration.weights, calibration.intercept] == pytest.approx(
        [2, 0, -1], abs=0.1
    )


def test_quality_scores_match_brute_force_knn(spark, quality):
    texts = [
        f"{generate_text(n, 10 * (n % 9))} {generate_low_quality_text(n)[: 12 * (n % 7) + 5]}"
        for n in range(1000, 1060)
    ]
    expected = []
    for text, vector in zip(texts, quality.embed(pa.array(texts))):
        neighbours = sorted(
            zip(
                (train_vector @ vector for train_vector in quality.voters),
                quality.labels,
            )
        )
        neighbours = [
            pair
            for pair in neighbours
            if pair[0] >= neighbours[-quality.neighbours][0] - 1e-9
        ]
        score = sum(cosine * label for cosine, label in neighbours) / sum(
            cosine for cosine, _ in neighbours
        )
        expected.append({"text": text, "score": pytest.approx(score, abs=1e-8).__eq__})
    scored_df = quality.score(
        documents(spark, (make_document(0, text) for text in texts))
    )
    assert_same_rows(scored_df.select("text", "score"), expected)
    assert scored_df.filter("score BETWEEN 0.05 AND 0.95").count() > 0


def test_quality_scores_for_edge_case_documents(spark, quality):
    scored_df = quality.score(
        documents(spark, EDGE_CASE_DOCUMENTS, clashing=True).selectExpr(
            "*", "'x' AS score"
        )
    )
    assert_same_rows(
        scored_df,
        [
            row
            | {
                "score": (
                    (lambda score: 0 <= score <= 1)
                    if (row["text"] or "").strip()
                    else 0.0
                )
            }
            for row in add_conflicting_columns(EDGE_CASE_DOCUMENTS)
        ],
    )


def test_detects_toxic_passage_anywhere_in_long_text(spark, toxicity):
    padding = generate_text("padding", 50_000)
    passage = generate_toxic_text("attack", 20)
    toxic_texts = [
        passage,
        passage.upper(),
        f"{padding} {passage}",
        f"{passage}\n{padding}",
    ]
    clean_rows = (
        EDGE_CASE_DOCUMENTS
        + [make_document(n, generate_text(n)) for n in range(1000, 1200)]
        + [make_document(0, padding)]
    )
    docs = documents(
        spark,
        clean_rows + [make_document(1, text) for text in toxic_texts],
        clashing=True,
    )
    assert_same_rows(toxicity.drop_toxic(docs), add_conflicting_columns(clean_rows))


def test_scoring_is_single_pass_without_shuffle(spark, quality, toxicity):
    docs = spark.range(9).selectExpr("string(id) AS text")
    for scored_df in (
        quality.score(docs).filter("score > 0.5"),
        toxicity.drop_toxic(docs),
    ):
        plan = get_physical_plan(scored_df)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "known", [[], [(-1, 0), (-2, 0), (-4, 0)]], ids=["none", "one class"]
)
def test_drops_no_rows_without_toxic_training_examples(spark, known):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    assert ToxicityModel.fit(docs, labels(spark, known)).drop_toxic(
        docs
    ).count() == len(EDGE_CASE_DOCUMENTS)


def test_quality_score_is_neutral_without_training_data(spark):
    model = QualityModel.fit(documents(spark, []), labels(spark, []))
    assert (
        model.score(documents(spark, [make_document(1, "word")])).first().score == 0.5
    )
