"""Test that shuffle and storage stay a small multiple of input size and optimizations preserve results."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp, lit

from pagesift import (
    ScanIndex,
    Settings,
    StoredIndex,
    autocomplete,
    ingest_files,
    search,
)
from pagesift.index.settings import TEXT_FIELDS
from pagesift.index.term_totals import sum_by_term
from pagesift.learning.related import find_related_terms
from pagesift.operators.autocomplete import (
    find_pages_with_prefix,
    build_short_prefix_completions,
)
from pagesift.operators.joins import SizedLookup
from pagesift.operators.ranking import BM25Ranker, build_full_text_queries
from pagesift.operators.top_k import top_k_with_total
from pagesift.operators.upserts import add_version_stamps, stamp_updates
from pagesift.plans import inputs
from pagesift.scratch import get_scratch_dir
from tests.brute_force.indexing import postings, count_terms
from tests.builders import (
    frame,
    make_page,
    make_ocr_payload,
    scan_object,
    update,
    write_data_folder,
)
from tests.rows import (
    assert_same_rows,
    measure_shuffle_bytes,
    collect_rows,
    count_scanned_rows,
)

# Synthetic text built from random words, so nearly every phrase is unique to one page.
RNG = random.Random(1)
WORDS = ["".join(RNG.choices("bcdfghklmnprtvw", k=7)) for _ in range(1000)]
PAGES = [
    make_page(
        f"gs://scans/{n // 2}.pdf",
        n,
        " ".join(RNG.choices(WORDS, k=60)),
        user_id=n % 50,
    )
    for n in range(2000)
]
TEXT_BYTES = sum(len(row["body"]) for row in PAGES)


@pytest.fixture
def pages(spark):
    return frame(spark, "indexed_pages", PAGES)


def measure_stored_bytes(spark, table):
    files = spark.table(table).selectExpr("_metadata.file_path").distinct().collect()
    return sum(Path(path.removeprefix("file:")).stat().st_size for (path,) in files)


def measure_checkpoint_bytes(spark, action):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(scratch_dir.glob("rdd-*"))
    action()
    new_checkpoints = set(scratch_dir.glob("rdd-*")) - existing_checkpoints
    return sum(
        part.stat().st_size
        for checkpoint in new_checkpoints
        for part in checkpoint.glob("part-*")
    )


@pytest.fixture
def lasting_checkpoints(spark, monkeypatch):
    """Retain checkpointed DataFrames so Spark cannot clean up their files before they are measured."""
    dataframe_cls = type(spark.range(0))
    retained_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_retain(df):
        retained_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_retain)


def test_refresh_checkpoints_are_smaller_than_input_text(
    spark, database, pages, lasting_checkpoints
):
    index = StoredIndex.create(spark, f"{database}.scans")
    index.load(pages)
    assert measure_checkpoint_bytes(spark, index.refresh) / TEXT_BYTES < 1


def test_postings_of_unchanged_pages_are_read_without_shuffle(large_spark, database):
    index = StoredIndex.create(
        large_spark, f"{database}.scans", Settings(fields=("body",))
    )
    index.load(frame(large_spark, "indexed_pages", PAGES))
    index.refresh()
    rescan = update(1, PAGES[0]["uri"], 0, "engine", 1)
    index.upsert(stamp_updates(frame(large_spark, "page_updates", [rescan])))
    index.refresh()

    def check_postings():
        expected = postings([PAGES[0] | {"body": "engine"}, *PAGES[1:]], ["body"])
        assert_same_rows(index.postings("body"), expected)

    assert measure_shuffle_bytes(large_spark, check_postings) / TEXT_BYTES < 0.1


def test_index_build_does_not_shuffle_phrase_postings(spark, database, pages):
    index = StoredIndex.create(spark, f"{database}.scans")
    index.load(pages)
    assert measure_shuffle_bytes(spark, index.refresh) / TEXT_BYTES < 15
    for table in ("postings", "terms"):
        assert measure_stored_bytes(spark, f"{index.name}__{table}") / TEXT_BYTES < 7


@pytest.fixture
def title_index(spark, database, pages):
    """Return a loaded index with almost no postings, so shuffle size reflects only its pages."""
    index = StoredIndex.create(
        spark, f"{database}.scans", Settings(stem=False, fields=("title",))
    )
    index.load(pages)
    return index


def upsert_titles(index, pages, title):
    index.upsert(
        add_version_stamps(
            pages.select("id", lit(title).alias("title")), current_timestamp()
        )
    )


def test_updated_pages_are_merged_and_clustered_in_one_shuffle(
    spark, title_index, pages
):
    upsert_titles(title_index, pages, "engine")
    assert measure_shuffle_bytes(spark, title_index.refresh) / TEXT_BYTES < 1.5
    assert title_index.searchable_pages().filter("title = 'engine'").count() == len(
        PAGES
    )


def test_compaction_delta_encodes_phrases(spark, database):
    index = StoredIndex.create(
        spark, f"{database}.scans", Settings(fields=("autocomplete",))
    )
    for uri in "ab":
        duplicate_pages = [make_page(uri, n, PAGES[0]["body"]) for n in range(50)]
        index.load(frame(spark, "indexed_pages", duplicate_pages))
    index.compact()
    files = (
        spark.table(f"{index.name}__postings").select("_metadata.file_path").distinct()
    )
    encodings = set()
    for (path,) in files.collect():
        footer = pq.read_metadata(path.removeprefix("file:"))
        encodings.update(
            footer.row_group(0).column(footer.schema.names.index("term")).encodings
        )
    assert encodings == {"DELTA_BYTE_ARRAY"}


def test_jobs_load_stored_pages_without_shuffle(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, indexed_pages=PAGES)
    indexes = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: indexes.append(inputs.create_unrefreshed_index(spark, data_dir)),
        )
        == 0
    )
    assert indexes[0].pages().count() == len(PAGES)


def write_scan_folder(path, rows, **extra_tables):
    """Write a data directory with one OCR result file and one scan object per page."""
    bodies = {f"gs://scans/{n}.pdf": row["body"] for n, row in enumerate(rows)}
    files = [
        dict(path=f"{uri}.json", payload=make_ocr_payload(uri, body))
        for uri, body in bodies.items()
    ]
    objects = list(map(scan_object, bodies))
    return write_data_folder(
        path, ocr_files=files, scan_objects=objects, **extra_tables
    )


def test_staged_files_are_smaller_than_input_text(spark, tmp_path):
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    existing_files = set(scratch_dir.glob("stage-*/*.parquet"))
    validation = inputs.validate_result_files(spark, write_scan_folder(tmp_path, PAGES))
    assert validation.records().count() == len(PAGES)
    staged_files = set(scratch_dir.glob("stage-*/*.parquet")) - existing_files
    assert 0 < sum(path.stat().st_size for path in staged_files) / TEXT_BYTES < 0.4


def test_reingesting_files_does_not_duplicate_postings_or_hits(
    spark, database, tmp_path
):
    data_dir = write_scan_folder(tmp_path, PAGES[:3])
    sources = (
        inputs.get_result_storage(spark, data_dir),
        "**",
        inputs.scan_objects(spark, data_dir),
    )
    index = StoredIndex.create(spark, f"{database}.scans", Settings(fields=("body",)))
    for _ in range(2):
        ingest_files(*sources, index, inputs.get_rejects_table_name(index))
    n_postings = len(list(postings(PAGES[:3], ["body"])))
    assert spark.table(f"{index.name}__postings").count() == n_postings
    assert search(index, " ".join(row["body"][:7] for row in PAGES[:3])).count() == 3


def test_sorted_runs_contain_all_postings(spark, odd, database, monkeypatch):
    monkeypatch.setattr("pagesift.index.revision._MAX_CLUSTERED_TOKENS", 0)
    monkeypatch.setattr("pagesift.index.inversion._RUN_BYTES", 500)
    monkeypatch.setattr("pagesift.index.term_totals._RUN_BYTES", 20_000)
    monkeypatch.setattr("pagesift.index.term_totals._MIN_ROWS_PER_RANGE", 200)
    index = StoredIndex.create(spark, f"{database}.scans")
    index.load(frame(spark, "indexed_pages", odd.pages))
    index.refresh()
    assert_same_rows(index.postings(*TEXT_FIELDS), postings(odd.pages))
    counts = count_terms(odd.pages).items()
    expected = [dict(field=f, term=t, df=df, ttf=ttf) for (f, t), (df, ttf) in counts]
    assert_same_rows(index.term_stats(*TEXT_FIELDS), expected)


def test_single_term_scan_skips_most_rows_in_sorted_runs(spark, database):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    index = StoredIndex.create(session, f"{database}.scans")
    index.load(frame(session, "indexed_pages", PAGES))
    index.refresh()
    phrases_df = index.postings("autocomplete")
    matched_df = phrases_df.filter(phrases_df.term == WORDS[0])
    assert matched_df.count() == sum(WORDS[0] in row["body"] for row in PAGES)
    assert count_scanned_rows(matched_df) < phrases_df.count() / 4


@pytest.mark.parametrize("bounds", [[], ["b"], ["", "a b", "zz", "￿", "😀"]])
def test_sum_by_term_is_independent_of_range_bounds(spark, bounds):
    terms = ["a", "a b", "b", "é", "￮", "😀"]
    df = spark.createDataFrame(
        [(t, n) for n in (3, -1, 5) for t in terms], "term string, n long"
    )
    assert collect_rows(sum_by_term(df, bounds)) == [
        dict(term=term, n=7) for term in terms
    ]


def test_slices_compress_repeated_short_words_in_phrases(spark):
    words = [word[:6] for row in PAGES for word in row["body"].split()]
    phrases = sorted(
        {f"{first} {second}" for first, second in zip(words[::2], words[1::2])}
    )
    phrases = phrases[: len(phrases) // 8]
    df = spark.createDataFrame([(term, 1) for term in phrases], "term string, n long")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(sum_by_term(df.coalesce(1), []))
    )
    assert shuffle_bytes / len(phrases) < 3.15


def test_shuffle_size_is_stable_as_term_range_count_grows(spark):
    terms = [
        f"{first} {second}" for first in sorted(WORDS) for second in sorted(WORDS[:20])
    ]
    df = spark.createDataFrame([(term, 1) for term in terms * 2], "term string, n long")

    def measure_shuffle_for_ranges(n_ranges):
        def check_sums():
            step = len(terms) // n_ranges
            sums = collect_rows(sum_by_term(df, terms[step::step]))
            assert sums == [dict(term=term, n=2) for term in terms]

        return measure_shuffle_bytes(spark, check_sums)

    assert measure_shuffle_for_ranges(500) < 1.3 * measure_shuffle_for_ranges(40)


def test_changed_terms_are_compared_in_compressed_slices(spark, database, pages):
    index = StoredIndex.create(spark, f"{database}.scans")
    index.load(pages)
    index.refresh()
    snapshot = StoredIndex(spark, index.name)
    rescans = [update(n, "again", n, row["body"], 1) for n, row in enumerate(PAGES)]
    index.upsert(stamp_updates(frame(spark, "page_updates", rescans)))
    index.refresh()

    def compare_term_stats():
        is_doubled = "df_after = 2 * df_before AND ttf_after = 2 * ttf_before"
        n_doubled = index.terms_moved_since(snapshot).filter(is_doubled).count()
        assert n_doubled == snapshot.term_stats(*TEXT_FIELDS).count()

    assert measure_shuffle_bytes(spark, compare_term_stats) / TEXT_BYTES < 13


def test_phrases_are_counted_in_compressed_slices(spark, pages):
    def collect_term_stats():
        collect_rows(ScanIndex(pages).term_stats(*TEXT_FIELDS).filter("df + ttf > 10"))

    assert measure_shuffle_bytes(spark, collect_term_stats) / TEXT_BYTES < 4


def test_short_prefix_completions_do_not_shuffle_one_row_per_phrase(spark, pages):
    def collect_completions():
        collect_rows(build_short_prefix_completions(ScanIndex(pages)))

    assert measure_shuffle_bytes(spark, collect_completions) / TEXT_BYTES < 5


def test_terms_that_share_a_context_are_not_shuffled_as_pairs(spark, monkeypatch):
    # The synthetic profiles all tie, so no score bound can prune a pair.
    profiles_df = spark.range(1000, 2500).selectExpr(
        "string(id) AS term", "'shared' AS context", "1D AS weight", "1L AS n_contexts"
    )
    monkeypatch.setattr("pagesift.learning.related.profiles", lambda _: profiles_df)

    def check_related_terms():
        rows = collect_rows(find_related_terms(profiles_df, size=1))
        assert sorted(row["related"] for row in rows) == ["1000"] * 1499 + ["1001"]

    assert measure_shuffle_bytes(spark, check_related_terms) < 1500**2


def test_most_short_prefix_matches_are_counted_without_sorting(pages, monkeypatch):
    sorted_row_counts = []

    def top_k_spy(df, *args):
        sorted_row_counts.append(df.count())
        return top_k_with_total(df, *args)

    monkeypatch.setattr("pagesift.operators.autocomplete.top_k_with_total", top_k_spy)
    hits = collect_rows(
        autocomplete(ScanIndex(pages), "b").filter("section = 'hit'").orderBy("rank")
    )
    ids = sorted(row["id"] for row in PAGES if " b" in f" {row['body']}")
    assert [(hit["id"], hit["total_hits"]) for hit in hits] == [
        (i, len(ids)) for i in ids[:10]
    ]
    assert sum(sorted_row_counts) < len(ids) / 3


def test_prefix_search_does_not_shuffle_a_page_id_per_posting(spark, database, pages):
    settings = Settings(fields=("autocomplete",), max_phrase_words=1)
    index = StoredIndex.create(spark, f"{database}.scans", settings)
    index.load(pages)
    index.refresh()
    requests = spark.createDataFrame(
        enumerate(WORDS[:100]), "request_id long, text string"
    )
    expected = [
        dict(request_id=n, id=row["id"])
        for n, word in enumerate(WORDS[:100])
        for row in PAGES
        if word in row["body"]
    ]

    def check_prefix_matches():
        assert_same_rows(find_pages_with_prefix(index, requests), expected)

    assert measure_shuffle_bytes(spark, check_prefix_matches) / TEXT_BYTES < 1.2


def test_postings_for_many_terms_are_aggregated_map_side(spark, pages):
    terms = SizedLookup.measure(
        spark.createDataFrame([(word,) for word in WORDS], "term string")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: ScanIndex(pages).excerpt(terms, "body"))
        / TEXT_BYTES
        < 1.5
    )


def test_postings_are_filtered_by_requesting_user_before_ranking(spark, pages):
    index = ScanIndex(pages)
    requests = spark.createDataFrame(
        [(1, WORDS[0], 7)], ["request_id", "text", "user_id"]
    )
    queries = build_full_text_queries(index, requests, user_id=requests.user_id)
    ranker = BM25Ranker(index, queries.distinct, same=("user_id",))
    n_hits = sum(row["user_id"] == 7 and WORDS[0] in row["body"] for row in PAGES)
    assert ranker._scoped.count() == ranker.hits().count() == n_hits > 0
