"""Fuzzy word matching that uses blocking keys to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    md5,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from pagesift.functions.edit_distance import MAX_EDITS, edits_between
from pagesift.operators.joins import SizedLookup
from pagesift.operators.partitioning import repartition_by_keys

MIN_WORD_LENGTH = 4
MIN_SIMILARITY = 0.5

# The number of deletion keys is quadratic in word length, so longer words use segment keys instead.
_LONG_WORD_LENGTH = 24
# Single-edit patterns contain only the block around the edit; the rest of the word is hashed.
_BLOCK_SIZE = 64


def find_fuzzy_matches(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Match each ``word`` to every similar vocabulary ``term``, excluding exact matches.

    The word must have at least four characters, and the pair must share a first character and be
    within two edits. Adds ``edits`` and ``similarity`` (1 - edits / shorter length, at least 0.5).

    Matching words are equal after at most two deletions from each, and two edits cannot affect all
    three separated segments. Blocking thus misses no pair; edit distance removes false positives.
    """
    word, term = col("word"), col("term")
    words = words.select("word").filter(length(word) >= MIN_WORD_LENGTH)
    word_keys = _add_deletion_keys(
        words.filter(length(word) <= _LONG_WORD_LENGTH), word
    ).unionByName(
        _add_segment_keys(words.filter(length(word) > _LONG_WORD_LENGTH), word, slack=0)
    )
    terms = repartition_by_keys(vocabulary, "term")
    term_keys = _add_deletion_keys(
        terms.filter(length(term) <= _LONG_WORD_LENGTH + MAX_EDITS), term
    ).unionByName(
        _add_segment_keys(
            vocabulary.filter(length(term) > _LONG_WORD_LENGTH - MAX_EDITS),
            term,
            MAX_EDITS,
        )
    )
    candidate_pairs = (
        SizedLookup.store(word_keys.distinct())
        .join(term_keys, "key")
        .drop("key")
        .distinct()
    )
    # Mark the UDF nondeterministic so the filter below does not recompute every edit distance.
    edit_distance = edits_between.asNondeterministic()(word, term)
    return (
        candidate_pairs.withColumn("edits", edit_distance)
        .withColumn("similarity", 1 - col("edits") / least(length(word), length(term)))
        .filter(
            col("edits").between(1, MAX_EDITS) & (col("similarity") >= MIN_SIMILARITY)
        )
    )


def build_single_edit_edges(words: DataFrame) -> DataFrame:
    """Build edges ``a, b`` between ``node`` values so that ``word``s one edit apart are connected.

    The first character is never edited. In ``ab*d`` the wildcard matches zero or one character, and
    ``a^bc`` matches two characters in either order. Words sharing a pattern are all one edit apart,
    so linking each to the minimum node is enough, and the alphabet size bounds the group size.
    """
    word, start, inserted, position = map(col, ("word", "start", "inserted", "at"))
    width = _BLOCK_SIZE + 1 - inserted
    prefix = F.left(word, start)
    suffix = substr(word, start + width + 1)
    is_whole_word = (prefix == "") & (suffix == "")
    blocks = (
        repartition_by_keys(words, "node")
        .withColumn("start", explode(sequence(lit(0), length(word), lit(_BLOCK_SIZE))))
        .withColumn("inserted", explode(lit([0, 1])))
        .select(
            *("node", "start", "inserted"),
            substr(word, start + 1, width).alias("block"),
            when(~is_whole_word, concat(md5(prefix), md5(suffix))).alias("rest"),
        )
    )

    block = col("block")
    left = substr(block, position, lit(1))
    right = substr(block, position + 1, lit(1))
    transposition = concat(lit("^"), least(left, right), greatest(left, right))
    can_transpose = (inserted == 0) & (right != "") & (left != right)
    patterns = array(
        overlay(block, lit("*"), position, 1 - inserted),
        when(can_transpose, overlay(block, transposition, position, 2)),
    )
    last_position = least(length(block) + inserted, lit(_BLOCK_SIZE))
    node_patterns = (
        blocks.filter(last_position > 0)
        .withColumn("at", explode(sequence(lit(1), last_position)))
        .filter(start + position > 1)
        .select("node", "rest", explode(patterns).alias("pattern"))
        .filter(col("pattern").isNotNull())
    )
    min_node = F.min("node").over(Window.partitionBy("pattern", "rest"))
    return node_patterns.select(col("node").alias("a"), min_node.alias("b")).filter(
        "a != b"
    )


def _add_deletion_keys(df: DataFrame, word: Column) -> DataFrame:
    """Add a ``key`` for each deletion of up to two characters. Deleting past the end is a no-op."""

    def delete_char(text: Column, position_column: str) -> Column:
        return overlay(text, lit(""), col(position_column), 1)

    return (
        df.withColumn("_first", explode(sequence(lit(2), length(word) + 1)))
        .withColumn("_rest", delete_char(word, "_first"))
        .withColumn("_second", explode(sequence("_first", length("_rest") + 1)))
        .select(
            *df.columns, xxhash64(delete_char(col("_rest"), "_second")).alias("key")
        )
    )


def _add_segment_keys(df: DataFrame, word: Column, slack: int) -> DataFrame:
    """Add a ``key`` for each of a word's three segments, varying length and offsets by ``slack``.

    Segments are separated by one character so that a transposition cannot affect two of them.
    """
    min_width, max_width = (
        ((length(word) + delta - 2) / 3).cast("int") for delta in (-slack, slack)
    )
    start = col("_third") * (col("_width") + 1) + col("_shift") + 1
    key = xxhash64(F.left(word, lit(1)), "_third", substr(word, start, col("_width")))
    return (
        df.withColumn("_width", explode(sequence(min_width, max_width)))
        .withColumn("_third", explode(lit([0, 1, 2])))
        .withColumn("_shift", explode(lit(list(range(-slack, slack + 1)))))
        .filter(start >= 1)
        .select(*df.columns, key.alias("key"))
    )
