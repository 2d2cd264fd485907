"""Test source mixing against iterative budget reallocation and a full sort of the documents."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, sqrt, when

from pagesift.llm.jobs import source_mix
from pagesift.llm.mixing import SamplingPlan, cyclic_weights
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.rows import assert_same_rows, get_physical_plan, collect_rows


def count_tokens(row):
    return len(re.findall(r"[^ \t-\r]+", row["text"] or ""))


def compute_target_sizes(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget, total_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_valid_report(report, rows):
    source_sizes = Counter()
    duplicate_group_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += count_tokens(row)
        duplicate_group_sizes[
            row["source"], row["doc_id"], row["text"]
        ] += count_tokens(row)
    targets = compute_target_sizes(source_sizes)
    assert Counter((r["doc_id"], r["size"]) for r in report) == Counter(
        (row["doc_id"], count_tokens(row)) for row in rows
    )
    for row in report:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        max_group_size = max(
            size for key, size in duplicate_group_sizes.items() if key[0] == source
        )
        assert abs(sampled_sizes[source] - target) <= max_group_size / 2 + 1e-6


def skewed_documents(spark):
    """Create a few small sources and a hot one with far more documents than histogram buckets."""
    return spark.range(40_000).selectExpr(
        "id doc_id",
        "repeat('w ', id % 9) text",
        "if(id % 5 > 0, 'hot', string(id % 4)) source",
    )


def test_source_mix_report_is_valid_on_sample(spark, sample):
    assert_valid_report(
        collect_rows(source_mix(spark, sample.folder)),
        read_table_rows(sample.folder, "documents"),
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_edge_case_copy_counts_match_report(request, session):
    rows = EDGE_CASE_DOCUMENTS + [
        make_document(n, "w " * (n % 50), [None, "a", "B", "📎"][n % 4])
        for n in range(400)
    ]
    rows.append(make_document(400, "", "wordless"))
    docs = documents(request.getfixturevalue(session), rows, clashing=True)
    plan = SamplingPlan.plan(docs, cyclic_weights(1, 2, 3))
    report = collect_rows(plan.report())
    assert_valid_report(report, rows)

    mixed_df = plan.apply(docs)
    assert mixed_df.columns == docs.columns
    copies = {(row["doc_id"], row["source"]): row["copies"] for row in report}
    expected = [
        row for row in rows for _ in range(copies[row["doc_id"], row["source"]])
    ]
    assert_same_rows(mixed_df, add_conflicting_columns(expected))


def test_refined_thresholds_match_full_sort(spark):
    docs = skewed_documents(spark)
    plan = SamplingPlan.plan(docs, cyclic_weights(1, 2, 3))
    report = collect_rows(plan.report())
    assert_valid_report(report, collect_rows(docs))

    draws = dict(plan.sized.select("doc_id", "draw").collect())
    hot_rows = sorted(
        (draws[row["doc_id"]], row["copies"])
        for row in report
        if row["source"] == "hot"
    )
    assert [copies for _, copies in hot_rows] == sorted(
        (copies for _, copies in hot_rows), reverse=True
    )
    assert not re.search(
        "Python|Arrow|Sort|Exchange hash", get_physical_plan(plan.apply(docs))
    )


def test_smaller_mix_is_subset_of_larger_regardless_of_partitioning(spark):
    weight = when(col("source") != "0", sqrt("source_size"))

    def count_sampled_ids(docs, fraction):
        return Counter(
            row.doc_id
            for row in SamplingPlan.plan(docs, weight, fraction).apply(docs).collect()
        )

    docs = skewed_documents(spark)
    small_mix = count_sampled_ids(docs, 0.3)
    large_mix = count_sampled_ids(docs.repartition(5), 0.31)
    assert small_mix < large_mix and all(doc_id % 20 for doc_id in large_mix)
