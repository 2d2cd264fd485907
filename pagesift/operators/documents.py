"""Views of the indexed pages by scanned document, by language and by thumbnail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from pagesift.functions.addresses import DEFAULT_THUMBNAILS, Thumbnails

PAGE_BREAK = "\f"
PAGES_PER_PART = 256


def build_document_parts(
    pages: DataFrame, pages_per_part: int = PAGES_PER_PART
) -> DataFrame:
    """Group each document's pages into parts by page range to bound row and group sizes.

    Returns ``uri, part, text`` and the partial aggregates that ``build_full_documents`` combines.
    """
    title_sort_key = struct(-unix_micros("created_date"), "page", "id", "title")
    part = expr(f"page DIV {pages_per_part}").alias("part")
    return pages.groupBy("uri", part).agg(
        _concat_in_order(struct("page", "id", col("body").alias("text"))).alias("text"),
        F.min(when(col("title").isNotNull(), title_sort_key)).alias("newest_title"),
        count("*").alias("n_pages"),
        count_if(col("body") == "").alias("n_empty"),
        F.max("page").alias("last_page"),
        size(collect_set(when(col("page") >= 1, col("page")))).alias("n_numbers"),
    )


def build_full_documents(pages: DataFrame) -> DataFrame:
    """Return ``uri, title, n_pages, n_empty, last_page, n_missing, full_text`` for each document.

    ``full_text`` is a single value and must fit in memory. For larger documents, use
    ``build_document_parts``. The other columns do not collect any page text.
    """
    n_missing = greatest(F.max("last_page"), lit(0)) - F.sum("n_numbers")
    return (
        build_document_parts(pages)
        .groupBy("uri")
        .agg(
            F.min("newest_title")["title"].alias("title"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_empty").alias("n_empty"),
            F.max("last_page").alias("last_page"),
            n_missing.alias("n_missing"),
            _concat_in_order(struct("part", "text")).alias("full_text"),
        )
    )


def explode_languages(pages: DataFrame) -> DataFrame:
    """Return one row per detected language of each page: ``id, pos, code, confidence``."""
    entries = pages.select("id", posexplode("language").alias("pos", "entry"))
    return entries.select("id", "pos", "entry.*")


def profile_languages(pages: DataFrame) -> DataFrame:
    """Compute per-language statistics: ``code, n_pages, n_documents, n_main, mean_confidence``.

    A page's main language is its first entry with the highest confidence.
    """
    languages = col("coded")
    max_confidence = array_max(languages["confidence"])
    main_language = get(
        F.filter(
            languages, lambda entry: entry["confidence"].eqNullSafe(max_confidence)
        ),
        0,
    )

    def flag_first_occurrence(entry: Column, idx: Column) -> Column:
        is_first = array_position(languages["code"], entry["code"]) == idx + 1
        return entry.withField("is_first", is_first)

    entries = pages.withColumn(
        "coded", F.filter("language", lambda entry: entry["code"].isNotNull())
    ).select(
        "uri",
        main_language["code"].alias("main"),
        inline(transform(languages, flag_first_occurrence)),
    )
    return entries.groupBy("code").agg(
        count_if("is_first").alias("n_pages"),
        count_distinct("uri").alias("n_documents"),
        count_if(col("is_first") & (col("code") == col("main"))).alias("n_main"),
        avg("confidence").alias("mean_confidence"),
    )


def find_thumbnail_collisions(
    pages: DataFrame, thumbnails: Thumbnails = DEFAULT_THUMBNAILS
) -> DataFrame:
    """Find URLs shared by multiple documents: ``thumbnail, n_documents, n_owners, first_uri``."""
    thumbnail_url = thumbnails.urls(col("uri"), col("page"))[0].alias("thumbnail")
    url_counts = pages.groupBy(thumbnail_url).agg(
        count_distinct("uri").alias("n_documents"),
        count_distinct("user_id").alias("n_owners"),
        F.min("uri").alias("first_uri"),
    )
    return url_counts.filter(col("n_documents") > 1)


def _concat_in_order(struct_col: Column) -> Column:
    """Collect and sort structs, then join their trailing ``text`` fields with page breaks."""
    return array_join(sort_array(collect_list(struct_col))["text"], PAGE_BREAK)
