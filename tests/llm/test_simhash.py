"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.bit_slices import find_near_pairs
from pagesift.llm.jobs import simhash_groups
from pagesift.llm.simhash import SimHash, bucket_masks
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.rows import assert_same_rows, get_physical_plan, collect_rows

NEAR_DUPLICATES = [
    make_document(n, f"{generate_text(n % 3, 900)} tail{n % 7} end{n}")
    for n in range(60)
]


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, 1)) if words else ()
    shingle_hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in shingle_hashes))
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(shingle_hashes))) for bits in bit_columns
        ),
        2,
    )


def partition(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(members) for node, members in components.items()}


def group_near_duplicates(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return partition(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def expected_groups(rows):
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    groups = group_near_duplicates(fingerprints)
    ids_by_group = {group: set() for group in groups.values()}
    for row, fingerprint in zip(rows, fingerprints):
        ids_by_group[groups[fingerprint]] |= {row["doc_id"]} - {None}
    return [
        dict(
            doc_id=row["doc_id"],
            fingerprint=fp,
            component_id=min(ids_by_group[groups[fp]], default=None),
        )
        for row, fp in zip(rows, fingerprints)
    ]


def generate_similar_fingerprints(rng, n_values, n_variable_bits):
    """Simulate near-duplicate fingerprints by randomly flipping bits within a fixed subset."""
    base = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), n_variable_bits)
    return [
        base ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(n_values)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(), st.integers(1, 200), st.sampled_from([0, 1, 2, 3, 4, 7, 8, 30, 63])
)
def test_find_near_pairs_matches_brute_force(seed, n_values, max_distance):
    rng = random.Random(seed)
    fingerprints = generate_similar_fingerprints(
        rng, n_values, min(2 * max_distance + 4, 64)
    )
    ends = [rng.randint(i + 1, n_values) for i in range(n_values)]
    batches = find_near_pairs(
        np.array(fingerprints, np.uint64), np.array(ends), max_distance
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(n_values)
        for j in range(i + 1, ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 4), (10**10, 10), (10**12, 20)]
)
def test_every_near_pair_shares_a_bucket_at_any_scale(n_fingerprints, n_masks):
    masks = bucket_masks(3, n_fingerprints)
    assert len(masks) == n_masks
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_skewed_buckets_preserve_connected_components(large_spark):
    rng = random.Random(1)
    fingerprints = (
        generate_similar_fingerprints(rng, 500, 9)
        + generate_similar_fingerprints(rng, 900, 22)
        + generate_similar_fingerprints(rng, 300, 64)
    )
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = large_spark.createDataFrame(zip(fingerprints), "fingerprint long")
    assert partition(
        fingerprints, SimHash(tile_rows=70).links(df).collect()
    ) == group_near_duplicates(fingerprints)


def test_groups_match_reference_on_sample_data(spark, sample):
    expected = expected_groups(read_table_rows(sample.folder, "documents"))
    assert_same_rows(
        simhash_groups(spark, sample.folder),
        [row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected],
    )


def test_groups_edge_cases_and_near_duplicates(spark):
    rows = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    actual = collect_rows(SimHash().groups(documents(spark, rows, clashing=True)))
    unsigned = [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual]
    assert_same_rows(unsigned, expected_groups(rows))
    assert len({row["component_id"] for row in actual}) < len(
        {row["fingerprint"] for row in actual}
    )


def test_drop_duplicates_keeps_one_row_per_group(spark):
    rows = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    representatives = {
        group["fingerprint"]: row
        for row, group in zip(rows, expected_groups(rows))
        if group["doc_id"] == group["component_id"]
    }
    deduplicated_df = SimHash().drop_duplicates(documents(spark, rows, clashing=True))
    # Expect one shuffle for the documents and one for the group representatives.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*_key", get_physical_plan(deduplicated_df)
            )
        )
        == 2
    )
    assert_same_rows(deduplicated_df, add_conflicting_columns(representatives.values()))


def test_rejects_invalid_max_distance():
    with pytest.raises(ValueError, match="distance"):
        SimHash(max_distance=64)
