"""Tests for the stored index lifecycle, upserts, refreshes and manually verified search results."""

import math
from itertools import permutations

import pytest

from pagesift import (
    IndexExistsError,
    IndexNotFoundError,
    ScanIndex,
    Settings,
    StoredIndex,
    Thumbnails,
    autocomplete,
    search,
    search_and_suggest,
)
from pagesift.index.revision import Revision
from pagesift.index.segments import count_segments_to_keep
from pagesift.index.settings import TEXT_FIELDS
from pagesift.operators.joins import SizedLookup
from pagesift.operators.ranking import BM25Ranker, build_full_text_queries
from pagesift.operators.search import score_all
from pagesift.operators.upserts import STAMPED_PAGE_SCHEMA, merge_by_id, stamp_updates
from pagesift.session import run_concurrently
from tests.brute_force.indexing import field_stats, postings, count_terms
from tests.builders import frame, make_page, update
from tests.rows import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
)

PAGES = [
    make_page("gs://scans/log/a.pdf", 1, "The aircraft K417TS was inspected."),
    make_page(
        "gs://scans/log/a.pdf",
        2,
        "<b>Quick</b> inspection of the aircraft &amp; aircraft engines",
    ),
    make_page("gs://scans/log/b.pdf", 1, "Quick quiet flight"),
]
A1, A2, B1 = (row["id"] for row in PAGES)


def create_stored_index(spark, name, pages=PAGES, **settings):
    index = StoredIndex.create(spark, name, Settings(**settings))
    index.load(frame(spark, "indexed_pages", pages))
    index.refresh()
    return StoredIndex(spark, name)


def upsert_bodies(index, minutes, **bodies):
    rescans = [update(minutes, uri, 1, body, minutes) for uri, body in bodies.items()]
    index.upsert(stamp_updates(frame(index.spark, "page_updates", rescans)))


@pytest.fixture(scope="module", params=["stored", "scan"])
def small_index(request, spark):
    if request.param == "stored":
        return create_stored_index(spark, "small")
    return ScanIndex(frame(spark, "indexed_pages", PAGES))


def test_scores_match_manually_verified_values(spark, small_index):
    expected = {
        "aircraft": {A2: 0.586293, A1: 0.507772},
        "K417TS": {A1: 1.059646},
        "inspecting": {A1: 0.507772, A2: 0.409140},
        "quick aircraft": {A2: 0.995433, B1: 0.507772, A1: 0.507772},
        "the": {},
    }
    requests = spark.createDataFrame(
        zip(expected, expected), "request_id string, text string"
    )
    assert_same_rows(
        score_all(small_index, requests),
        [
            dict(request_id=query, id=page_id, score=score)
            for query, hits in expected.items()
            for page_id, score in hits.items()
        ],
    )


def test_single_query_with_excluded_fields_and_thumbnails(small_index):
    thumbnails = Thumbnails("s3://$images/", (64,))
    (hit,) = collect_rows(
        search(small_index, "k417ts", exclude=["title"], thumbnails=thumbnails)
    )
    assert hit["fragments"] == ["The aircraft <em>K417TS</em> was inspected"]
    assert hit["thumbnails"] == ["s3://$images/a.pdf/64/1.png"]
    assert "body" in hit and "title" not in hit


def test_misspelled_query_returns_suggestion(small_index):
    (row,) = collect_rows(
        search_and_suggest(small_index, "Aircrfat", fields=["title", "body"])
    )
    assert (row["section"], row["phrase"]) == ("suggestion", "aircraft")


def test_autocomplete_with_single_prefix(small_index):
    rows = collect_rows(
        autocomplete(small_index, "q", size=3).orderBy("section", "rank")
    )
    assert [(row["id"] or row["term"], row["doc_count"]) for row in rows] == [
        *((B1, None), (A2, None)),
        *(("quick", 2), ("quick inspection", 1), ("quick inspection of", 1)),
    ]


def test_settings_are_persisted_with_index(spark, database):
    pages = [make_page("a", 1, "it's the engines 点検 📎"), make_page("b", 1, "engine")]
    settings = dict(
        stop_words=("it's", "${x}\\", "token"),
        stem=False,
        max_phrase_words=2,
        unicode_words=True,
    )
    index = create_stored_index(spark, f"{database}.plain", pages, **settings)
    assert index.settings == Settings(**settings)
    (hit,) = collect_rows(search(index, "It's THE engines 検 📎"))
    assert hit["fragments"] == [
        "it's <em>the</em> <em>engines</em> 点<em>検</em> <em>📎</em>"
    ]
    assert {row["term"] for row in collect_rows(autocomplete(index, "t"))} == {
        None,
        "the",
        "the engines",
    }


def test_small_key_sets_are_pushed_down_and_unindexed_fields_raise(spark, database):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    index = create_stored_index(session, f"{database}.scans", fields=("body",))
    terms = SizedLookup.measure(
        session.createDataFrame([("quick",), ("quiet",)], "term string")
    )
    plan = get_physical_plan(index.excerpt(terms, "body").postings)
    assert "PushedFilters: [In(term, [quick,quiet])]" in plan
    ids = SizedLookup.measure(session.createDataFrame([(A1,), (B1,)], "id string"))
    assert "PushedFilters: [In(id, " in get_physical_plan(index.searchable_pages(ids))
    with pytest.raises(ValueError, match="holds the fields"):
        autocomplete(index, "q")


def test_scans_skip_most_rows_for_single_and_multiple_keys(spark, database):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    pages = [make_page("a", n, f"w{n:04} w{n + 1:04}") for n in range(2000)]
    index = create_stored_index(
        session, f"{database}.scans", pages, fields=("body", "autocomplete")
    )
    for numbers in ([700], [*range(1, 60), *range(1940, 2000)]):
        terms_df = session.createDataFrame(
            [(f"w{n:04}",) for n in numbers], "term string"
        )
        postings_df = index.excerpt(SizedLookup.measure(terms_df), "body").postings
        assert (
            postings_df.count()
            == 2 * len(numbers)
            <= count_scanned_rows(postings_df)
            < 4000 / 3
        )


def test_autocomplete_reads_each_phrase_table_once(spark, database, monkeypatch):
    index = create_stored_index(spark, f"{database}.scans")
    read_phrases = StoredIndex._phrases
    tables = []

    def phrases_spy(self, table, prefixes):
        tables.append(table.name)
        return read_phrases(self, table, prefixes)

    monkeypatch.setattr(StoredIndex, "_phrases", phrases_spy)
    assert autocomplete(index, "quick i").count() == 5
    assert sorted(tables) == [f"{index.name}__postings", f"{index.name}__terms"]


def test_postings_and_hits_are_not_shuffled(spark, small_index):
    assert "Exchange" not in get_physical_plan(small_index.postings(*TEXT_FIELDS))
    queries = build_full_text_queries(small_index, "quick aircraft")
    plan = get_physical_plan(BM25Ranker(small_index, queries.distinct).best())
    assert (
        "Exchange" not in plan[plan.rindex("Window") : plan.index("BroadcastHashJoin")]
    )


def test_create_and_drop_do_not_affect_unrelated_tables(spark, database):
    name = f"{database}.scans"
    StoredIndex.create(spark, name)
    spark.range(1).write.saveAsTable(f"{database}.foreign__pages")
    for conflicting_name in (name, f"{database}.foreign"):
        with pytest.raises(IndexExistsError):
            StoredIndex.create(spark, conflicting_name)

    StoredIndex.drop(spark, name)
    for missing_name in (name, f"{database}.foreign"):
        with pytest.raises(IndexNotFoundError):
            StoredIndex.drop(spark, missing_name)
    assert [table.name for table in spark.catalog.listTables(database)] == [
        "foreign__pages"
    ]
    with pytest.raises(ValueError, match="table name"):
        StoredIndex.drop(spark, "../scans")


def test_merge_is_independent_of_order_and_batching(spark):
    updates = [
        update(1, "a", 1, "old", 1, title="T", tag=["a", "b"]),
        update(2, "a", 1, "new", 2, title="U", tag=["c"]),
        update(3, "a", 1, "", 3, tag=[]),
    ]
    for *earlier, last in permutations(updates):
        merged = merge_by_id(stamp_updates(frame(spark, "page_updates", earlier)))
        (row,) = collect_rows(
            merge_by_id(
                merged.union(stamp_updates(frame(spark, "page_updates", [last] * 2)))
            )
        )
        assert (row["body"], row["title"], row["tag"]) == ("", "U", [])


def test_index_matches_rebuild_after_failed_and_concurrent_refreshes(
    spark, odd, database, monkeypatch
):
    index = create_stored_index(spark, f"{database}.scans", odd.pages)
    first, second, third = (
        stamp_updates(frame(spark, "page_updates", odd.updates[n::3])) for n in range(3)
    )

    index.upsert(first)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Revision, "field_changes", lambda *_: 1 / 0)
        index.refresh()
    assert_same_rows(
        StoredIndex(spark, index.name).postings("body"), postings(odd.pages, ["body"])
    )

    index.refresh()

    def upsert_and_refresh(updates_df):
        other_handle = StoredIndex(spark, index.name)
        other_handle.upsert(updates_df)
        other_handle.refresh()

    run_concurrently(
        spark, lambda: upsert_and_refresh(second), lambda: upsert_and_refresh(third)
    )
    index = StoredIndex(spark, index.name)

    merged = odd.merge_pages()
    assert_same_rows(index.searchable_pages(), merged)
    assert_same_rows(index.postings(*TEXT_FIELDS), postings(merged))
    assert_same_rows(index.field_stats(), field_stats(merged))
    assert_same_rows(
        index.term_stats(*TEXT_FIELDS),
        [
            dict(field=field, term=term, df=doc_freq, ttf=total_term_freq)
            for (field, term), (doc_freq, total_term_freq) in count_terms(
                merged
            ).items()
        ],
    )
    rebuilt = ScanIndex(frame(spark, "indexed_pages", merged))
    assert_same_rows(
        search(index, "quick engine sheet"), search(rebuilt, "quick engine sheet")
    )


def test_only_changed_text_fields_are_reindexed(spark, database):
    def make_pages(texts):
        return [
            make_page(uri, 1, body, title=title) for uri, (body, title) in texts.items()
        ]

    before = dict(
        a=("quick flight", "log"), b=("quiet wing", "draft"), c=("quick fix", "memo")
    )
    after = before | dict(
        b=("quiet wing", "report"), c=("", "memo"), d=("quick quay", None)
    )
    index = create_stored_index(spark, f"{database}.scans", make_pages(before))
    rescans = [
        update(1, uri, 1, body, 1, title=title) for uri, (body, title) in after.items()
    ]
    index.upsert(stamp_updates(frame(spark, "page_updates", rescans)))
    index.refresh()

    indexed = make_pages(before) + make_pages(dict(b=("", "report"), d=after["d"]))
    assert spark.table(f"{index.name}__postings").count() == len(
        list(postings(indexed))
    )
    assert_same_rows(index.postings(*TEXT_FIELDS), postings(make_pages(after)))
    assert_same_rows(index.field_stats(), field_stats(make_pages(after)))
    assert_same_rows(index.searchable_pages(), index.pages())
    prefixes = SizedLookup.measure(spark.createDataFrame([("quick ",)], "lead string"))
    phrases = sorted(
        row["term"] for row in collect_rows(index.continuations(prefixes, 1))
    )
    assert phrases == ["quick flight", "quick quay"]


def test_index_without_unchanged_text_markers_is_migrated(spark, database, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr("pagesift.index.stored._PAGE", STAMPED_PAGE_SCHEMA)
        create_stored_index(
            spark,
            f"{database}.scans",
            [make_page(uri, 1, "old") for uri in "ab"],
            fields=("body",),
        )
    index = StoredIndex(spark, f"{database}.scans")
    upsert_bodies(index, 1, a="old", b="new")
    index.refresh()
    expected = postings([make_page("a", 1, "old"), make_page("b", 1, "new")], ["body"])
    assert_same_rows(index.postings("body"), expected)


def test_concurrent_refreshes_on_shared_handle_index_each_page_once(
    spark, database, monkeypatch
):
    index = StoredIndex.create(spark, f"{database}.scans", Settings(fields=("body",)))
    index.load(frame(spark, "indexed_pages", PAGES))
    build_revision, analyzed_counts = Revision.of, []

    def revision_spy(pages, *args):
        analyzed_counts.append(pages.count())
        return build_revision(pages, *args)

    monkeypatch.setattr(Revision, "of", revision_spy)
    run_concurrently(spark, index.refresh, index.refresh)
    assert analyzed_counts == [len(PAGES)]
    assert_same_rows(index.postings("body"), postings(PAGES, ["body"]))


def test_slow_refresh_does_not_overwrite_newer_refreshes(spark, database, monkeypatch):
    slow_writer = create_stored_index(
        spark, f"{database}.scans", [make_page("a", 1, "first")], fields=("body",)
    )
    fast_writer = StoredIndex(spark, slow_writer.name)

    def interleave_refreshes(*args):
        monkeypatch.undo()
        for minutes, bodies in ((2, {"a": "newtext"}), (3, {"b": "second"})):
            upsert_bodies(fast_writer, minutes, **bodies)
            fast_writer.refresh()
        return Revision.field_changes(*args)

    upsert_bodies(slow_writer, 1, a="oldtext")
    monkeypatch.setattr(Revision, "field_changes", interleave_refreshes)
    slow_writer.refresh()
    reader = StoredIndex(spark, slow_writer.name)
    for df in (reader.postings("body"), reader.term_stats("body")):
        assert sorted(row["term"] for row in collect_rows(df)) == ["newtext", "second"]


def test_search_cost_does_not_grow_with_refresh_count(spark, database):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    index = StoredIndex.create(
        session, f"{database}.scans", Settings(fields=("body",), stem=False)
    )

    def measure_search_cost(job_group):
        session.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        collect_rows(search(index, "engine"))
        session.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        n_jobs = len(session.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        return n_jobs, get_physical_plan(index.postings("body")).count("\n")

    costs = []
    for minutes in range(1, 31):
        upsert_bodies(
            index,
            minutes,
            status=f"s{minutes}",
            **{f"p{minutes % 20}": f"engine v{minutes}"},
        )
        index.refresh()
        if minutes in (3, 30):
            costs.append(measure_search_cost(f"{database}-{minutes}"))
    assert all(0 < late <= early for early, late in zip(*costs))

    pages = [make_page(f"p{n % 20}", 1, f"engine v{n}") for n in range(11, 31)]
    expected = list(
        postings([*pages, make_page("status", 1, "s30")], ["body"], stem=False)
    )
    assert_same_rows(StoredIndex(session, index.name).postings("body"), expected)
    index.compact()
    compacted = StoredIndex(session, index.name).postings("body")
    assert_same_rows(compacted, expected)
    assert count_scanned_rows(compacted) == len(expected)


def test_segment_count_and_write_amplification_are_logarithmic():
    sizes, n_indexed, n_refreshes = [], 0, 100_000
    for _ in range(n_refreshes):
        n_kept = count_segments_to_keep(sizes, 1)
        sizes[n_kept:] = [1 + sum(sizes[n_kept:])]
        n_indexed += sizes[-1]
        assert len(sizes) <= math.log2(n_refreshes)
    assert n_indexed <= n_refreshes * math.log2(n_refreshes)


@pytest.mark.parametrize("max_words", [1, 3])
def test_autocomplete_reflects_updates_and_max_phrase_words(spark, database, max_words):
    settings = dict(fields=("autocomplete",), max_phrase_words=max_words, stop_words=())
    index = create_stored_index(spark, f"{database}.scans", **settings)
    rescan = update(1, PAGES[2]["uri"], 1, "quay wall north side", 1)
    index.upsert(stamp_updates(frame(spark, "page_updates", [rescan])))
    index.refresh()

    phrases = ["quay", "quay wall", "quay wall north"][:max_words]
    phrases += ["quick", "quick inspection", "quick inspection of"][:max_words]
    for search_index in (index, ScanIndex(index.pages(), index.settings)):
        terms = (
            autocomplete(search_index, "q").filter("section = 'term'").orderBy("rank")
        )
        assert [row["term"] for row in collect_rows(terms)] == phrases


def test_copy_uses_new_settings_and_original_remains_searchable(spark, database):
    old = create_stored_index(spark, f"{database}.old", fields=("body",))
    new = old.copy_to(
        f"{database}.new", Settings(stop_words=(), stem=False, fields=("body",))
    )
    assert {row["id"] for row in collect_rows(score_all(old, "the flights"))} == {B1}
    assert {row["id"] for row in collect_rows(score_all(new, "the flights"))} == {
        A1,
        A2,
    }
