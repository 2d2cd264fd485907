"""Learn OCR character confusions from pages that were scanned more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from pagesift.functions.markup import strip_markup
from pagesift.functions.words import lower_case, split_words
from pagesift.index.inversion import word_positions
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.partitioning import repartition_by_keys
from pagesift.operators.upserts import with_page_ids
from pagesift.scratch import materialize

# Maximum length of an OCR substitution, such as "m" for "rn". Longer edits imply a different word.
MAX_CONFUSED_CHARS = 2
# Minimum Jaccard similarity of word trigrams for two texts to count as scans of the same page.
MIN_OVERLAP = 0.3

_BOUNDARY_MARKER = "|"


def learn_ocr_confusions(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per confusion: ``intended, misread, n_misreadings, n_words, n_chances, rate``.

    Two scans of a page are aligned on words whose left and right neighbours both match. If the
    aligned words differ, the spelling that is more frequent in the index is treated as intended.
    ``n_words`` counts the distinct word pairs with the confusion, ``n_chances`` counts occurrences
    of the intended characters in the compared scans, and ``rate`` is the fraction misread.
    """
    scan_pairs = _pair_rescans(pages, updates)
    mismatches = SizedLookup.store(_count_word_mismatches(scan_pairs))
    confusions = (
        _trim_common_affixes(_orient_by_frequency(mismatches, pages))
        .groupBy("intended", "misread")
        .agg(F.sum("count").alias("n_misreadings"), count("*").alias("n_words"))
    )
    return shuffle_join(
        confusions, _count_char_ngrams(scan_pairs), "intended"
    ).withColumn("rate", col("n_misreadings") / col("n_chances"))


def _pair_rescans(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Pair each page's first scan with each distinct rescan, as ``old`` and ``new`` word trigrams.

    The first scan is the stored page, or the earliest update if the page is not stored.
    """
    arrival = F.min(struct("created_date", "update_id")).alias("arrival")
    scans = materialize(with_page_ids(updates).groupBy("id", "body").agg(arrival))
    ids = SizedLookup.measure(scans.select("id").distinct())
    stored = ids.select_from(pages.select("id", "body"), "id")
    by_page = stored.unionByName(scans, allowMissingColumns=True).groupBy("id")
    first_scans = SizedLookup.store(
        by_page.agg(F.min(struct("arrival", "body")).alias("first"))
    )
    pairs = (
        first_scans.join(repartition_by_keys(scans, "id", "body"), "id")
        .filter("first.arrival IS NULL OR first.body != body")
        .selectExpr("id", "first.body AS old", "body AS new", "md5(body) AS rescan")
    )

    padding = array(lit(_BOUNDARY_MARKER))
    sides = ("old", "new")
    words = {
        side: concat(padding, split_words(strip_markup(col(side))), padding)
        for side in sides
    }
    trigrams = {side: _word_trigrams(col(side)) for side in sides}
    n_distinct = size(array_union("old", "new"))
    is_same_page = size(array_intersect("old", "new")) >= MIN_OVERLAP * n_distinct
    compared = (
        pairs.withColumns(words)
        .withColumns(trigrams)
        .withColumn("is_same", is_same_page)
    )
    return materialize(compared).filter("is_same")


def _count_word_mismatches(scan_pairs: DataFrame) -> DataFrame:
    """Count word pairs that differ but have the same two neighbours, as ``old, new, count``."""

    def select_unmatched_words(side: str, other_side: str) -> DataFrame:
        trigram = explode(array_except(side, other_side)).alias("phrase")
        return scan_pairs.select("id", "rescan", trigram).select(
            "id",
            "rescan",
            regexp_replace("phrase", " .* ", " ").alias("neighbours"),
            _middle_word(col("phrase")).alias(side),
        )

    unmatched = select_unmatched_words("old", "new").unionByName(
        select_unmatched_words("new", "old"), allowMissingColumns=True
    )
    return (
        unmatched.groupBy("id", "rescan", "neighbours")
        .agg(
            *(
                when(count(side) == 1, F.max(side)).alias(side)
                for side in ("old", "new")
            )
        )
        .dropna()
        .groupBy("old", "new")
        .count()
    )


def _orient_by_frequency(mismatches: SizedLookup, pages: DataFrame) -> DataFrame:
    """Return ``right, wrong, count``; ``right`` is the more frequent spelling (``old`` on ties)."""
    spellings = mismatches.frame.select(explode(array("old", "new")).alias("word"))
    lookup_words = SizedLookup.measure(
        spellings.select(lower_case(col("word")).alias("word"))
    )
    counts = word_positions(pages).groupBy("word").agg(count("*").alias("n"))
    frequencies = SizedLookup.store(lookup_words.narrow(counts, "word").frame)

    pairs = mismatches.frame
    for side in ("old", "new"):
        joined = frequencies.join(
            pairs.withColumn("word", lower_case(col(side))), "word", "left"
        )
        pairs = joined.withColumn(f"n_{side}", coalesce("n", lit(0))).drop("word", "n")
    return pairs.groupBy(
        expr("IF(n_old >= n_new, old, new) AS right"),
        expr("IF(n_old >= n_new, new, old) AS wrong"),
    ).agg(F.sum("count").alias("count"))


def _trim_common_affixes(pairs: DataFrame) -> DataFrame:
    """Strip each pair's common suffix and prefix, keeping edits within ``MAX_CONFUSED_CHARS``."""
    trimmed = {"intended": col("right"), "misread": col("wrong")}
    for _ in ("end", "beginning"):
        pairs = pairs.withColumns(
            {name: reverse(text) for name, text in trimmed.items()}
        )
        characters = (split(name, "") for name in trimmed)
        char_matches = zip_with(*characters, lambda a, b: a.eqNullSafe(b))
        pairs = pairs.withColumn("at", array_position(char_matches, False).cast("int"))
        trimmed = {name: substr(name, "at") for name in trimmed}
    differences = pairs.withColumns(trimmed)
    return differences.filter(greatest(*map(length, trimmed)) <= MAX_CONFUSED_CHARS)


def _count_char_ngrams(scan_pairs: DataFrame) -> DataFrame:
    """Count short character n-grams in the scans; the empty n-gram counts once per character."""
    trigrams = scan_pairs.select(explode(concat("old", "new")).alias("phrase"))
    word_counts = trigrams.groupBy(_middle_word(col("phrase")).alias("word")).count()
    return (
        word_counts.withColumn("at", explode(sequence(lit(1), length("word"))))
        .withColumn("width", explode(sequence(lit(0), lit(MAX_CONFUSED_CHARS))))
        .filter(col("at") + col("width") <= length("word") + 1)
        .groupBy(substr("word", "at", "width").alias("intended"))
        .agg(F.sum("count").alias("n_chances"))
    )


def _word_trigrams(words: Column) -> Column:
    space = lit(" ")
    return transform(
        F.slice(words, 3, size(words)),
        lambda third_word, i: concat(words[i], space, words[i + 1], space, third_word),
    )


def _middle_word(trigram: Column) -> Column:
    return split_part(trigram, lit(" "), lit(2))
