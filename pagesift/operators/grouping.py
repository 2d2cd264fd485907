"""Group spelling variants and related documents using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    length,
    lit,
    md5,
    struct,
    unhex,
)

from pagesift.functions.words import words_of
from pagesift.index.inversion import word_positions
from pagesift.operators.components import connected_components
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.near_words import build_single_edit_edges
from pagesift.scratch import materialize

MIN_VARIANT_LENGTH = 6
# A serial or case code: ASCII letters and digits, a letter first, and at least four digits.
CODE_PATTERN = r"^[a-z](?:[a-z]*+[0-9]){4}[a-z0-9]*+\z"


def group_spellings(
    pages: DataFrame, min_length: int = MIN_VARIANT_LENGTH
) -> DataFrame:
    """Group words connected by single edits, returning ``word, head, occurrences, group_size``.

    ``head`` is the most frequent word in the group. Short words and numbers are excluded because
    almost all of them are within edit distance 1 of another.
    """
    is_eligible = (length("word") >= min_length) & col("word").rlike(r"^\p{L}")
    counts = word_positions(pages).filter(is_eligible).groupBy("word").count()
    words = materialize(counts.withColumn("node", unhex(md5("word"))))
    members = materialize(
        shuffle_join(
            words, connected_components(build_single_edit_edges(words)), "node"
        )
    )
    groups = members.groupBy("component").agg(
        F.min(struct(-col("count"), "word"))["word"].alias("head"),
        count("*").alias("group_size"),
    )
    grouped_words = SizedLookup.store(groups).join(members, "component", "left")
    return grouped_words.select(
        "word", "head", col("count").alias("occurrences"), "group_size"
    )


def link_documents(pages: DataFrame, code_pattern: str = CODE_PATTERN) -> DataFrame:
    """Group documents connected by shared codes, returning ``uri, n_codes, group_uri, group_size``.

    Documents containing a code are linked only to the one with the smallest URI, so the number of
    edges per code grows linearly rather than quadratically.
    """
    codes = F.filter(words_of(col("body")), lambda word: word.rlike(code_pattern))
    doc_codes = materialize(
        pages.select("uri", explode_outer(codes).alias("code")).distinct()
    )
    shared_codes = (
        doc_codes.dropna()
        .groupBy("code")
        .agg(F.min("uri").alias("b"), count("*").alias("n_holders"))
        .filter(col("n_holders") > 1)
    )
    edges = SizedLookup.store(shared_codes).join(
        doc_codes.dropna().withColumnRenamed("uri", "a"), "code"
    )
    components = connected_components(edges.filter("a != b")).withColumnRenamed(
        "node", "uri"
    )

    documents = doc_codes.groupBy("uri").agg(count("code").alias("n_codes"))
    members = materialize(shuffle_join(documents, components, "uri", "left"))
    groups = (
        members.dropna()
        .groupBy("component")
        .agg(F.min("uri").alias("group_uri"), count("*").alias("group_size"))
    )
    return (
        SizedLookup.store(groups)
        .join(members, "component", "left")
        .select(
            "uri",
            "n_codes",
            coalesce("group_uri", "uri").alias("group_uri"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
