"""Spelling suggestions ("did you mean") for queries, ranked by a noisy-channel model.

A correction replaces one out-of-vocabulary word. Its score is the sum, over its words, of the
language model and error model log probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    struct,
    transform,
    when,
)

from pagesift.functions.addresses import DEFAULT_THUMBNAILS, Thumbnails
from pagesift.functions.values import round_score
from pagesift.functions.words import is_stop_word
from pagesift.index.base import Index
from pagesift.index.settings import BODY, DID_YOU_MEAN
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.near_words import find_fuzzy_matches
from pagesift.operators.questions import DistinctQueries, Requests, to_requests_df
from pagesift.operators.ranking import TOP_HITS
from pagesift.operators.search import search, summarize_hits
from pagesift.operators.top_k import top_k
from pagesift.operators.word_models import UnigramModel
from pagesift.scratch import materialize
from pagesift.session import run_concurrently

TOP_CANDIDATES = 5
TOP_SUGGESTIONS = 5
# Probability that a word was typed as intended.
UNCHANGED_WEIGHT = 0.95


def find_word_candidates(
    vocabulary: DataFrame, words: DataFrame, size: int = TOP_CANDIDATES
) -> DataFrame:
    """Find the closest vocabulary terms for each out-of-vocabulary ``word``.

    Returns ``word, rank, candidate, edits, similarity, df``; higher document frequency wins ties.
    """
    known_words = vocabulary.select(col("term").alias("word"))
    unknown_words = shuffle_join(
        words.select("word").distinct(), known_words, "word", "left_anti"
    )
    fuzzy_matches = find_fuzzy_matches(unknown_words, vocabulary.select("term", "df"))
    top_candidates = top_k(
        fuzzy_matches, ["word"], [desc("similarity"), desc("df"), "term"], size
    )
    return top_candidates.selectExpr(
        "word", "rank", "term AS candidate", "edits", "similarity", "df"
    )


def suggest(
    model: UnigramModel, requests: Requests, size: int = TOP_SUGGESTIONS
) -> DataFrame:
    """Return the top corrections of each request's full text: ``request_id, rank, phrase, score``."""
    words = model.settings.words(col("text"))
    queries = DistinctQueries(model.vocabulary.sparkSession, requests, words=words)
    tokens = queries.distinct.select(
        "query", inline(_words_with_neighbours(col("words")))
    )
    candidates = find_word_candidates(model.vocabulary, tokens).select(
        "word", "candidate", "similarity"
    )
    corrections = SizedLookup.store(candidates).join(tokens, "word")
    corrections = corrections.withColumn(
        "sorts_earlier", col("candidate") < col("word")
    )

    # A correction changes only the two bigrams around one word; the rest are scored once per query.
    bigram_deltas = array(
        _build_bigram_struct("previous", "candidate", +1),
        _build_bigram_struct("candidate", "next", +1),
        _build_bigram_struct("previous", "word", -1),
        _build_bigram_struct("word", "next", -1),
    )
    correction_columns = ["pos", "candidate", "similarity", "sorts_earlier"]
    bigrams = corrections.select(
        "query", *correction_columns, inline(bigram_deltas)
    ).unionByName(
        tokens.select("query", "previous", "word", lit(1).alias("sign")),
        allowMissingColumns=True,
    )
    log_prob_sums = (
        model.with_probability(
            SizedLookup.store(bigrams.filter(col("word").isNotNull()))
        )
        .groupBy("query", *correction_columns)
        .agg(
            F.sum(col("sign") * log(UNCHANGED_WEIGHT * col("probability"))).alias("sum")
        )
    )

    baseline_score = F.max(when(col("pos").isNull(), col("sum"))).over(
        Window.partitionBy("query")
    )
    score = baseline_score + col("sum") + log("similarity") - math.log(UNCHANGED_WEIGHT)
    scored = log_prob_sums.withColumn("score", round_score(score)).filter(
        col("pos").isNotNull()
    )

    # Two corrections first differ at the earlier replaced word, so they can be sorted
    # alphabetically without building a potentially long phrase for every correction.
    alphabetical_order = [
        desc("sorts_earlier"),
        expr("IF(sorts_earlier, pos, -pos)"),
        "candidate",
    ]
    top_corrections = top_k(
        scored, ["query"], [desc("score"), *alphabetical_order], size
    )
    corrected_words = transform(
        "words", lambda word, i: when(i == col("pos"), col("candidate")).otherwise(word)
    )
    phrases = shuffle_join(top_corrections, queries.distinct, "query").select(
        "query", "rank", array_join(corrected_words, " ").alias("phrase"), "score"
    )
    return queries.reply(phrases)


def search_and_suggest(
    index: Index,
    requests: Requests,
    *,
    fields: Sequence[str] = (BODY,),
    size: int = TOP_HITS,
    thumbnails: Thumbnails = DEFAULT_THUMBNAILS,
) -> DataFrame:
    """Return hits for each original query (``section`` "hit") and its corrections ("suggestion")."""
    index = index.for_several_uses(*fields, DID_YOU_MEAN)
    results, suggestions = run_concurrently(
        index.spark,
        lambda: search(
            index, requests, fields=fields, size=size, thumbnails=thumbnails
        ),
        lambda: suggest(UnigramModel.of(index), requests),
    )
    hits = results.select(
        "request_id",
        lit("hit").alias("section"),
        *(
            "rank",
            "id",
            "uri",
            "page",
            "score",
            "total_hits",
            "fragments",
            "thumbnails",
        ),
    )
    labelled_suggestions = suggestions.withColumn("section", lit("suggestion"))
    return hits.unionByName(labelled_suggestions, allowMissingColumns=True)


def search_or_correct(index: Index, requests: Requests) -> DataFrame:
    """Search each query, falling back to its top correction if the original has no hits.

    Returns one row per request: ``request_id, corrected, used_text, total_hits, top_id,
    top_score``. A vocabulary lookup determines whether a query has hits, so each is searched once.
    """
    settings = index.settings
    model = UnigramModel.of(index)
    requests_df = to_requests_df(index.spark, requests).select("request_id", "text")
    term = explode(settings.stems(settings.content_words(col("text")))).alias("term")
    request_terms = SizedLookup.store(requests_df.select("request_id", term))

    content_words = model.vocabulary.filter(
        ~is_stop_word(col("term"), settings.stop_words)
    )
    indexed_terms = content_words.select(
        explode(settings.stems(array("term"))).alias("term")
    )
    matched_terms = request_terms.narrow(indexed_terms.distinct(), "term")
    matched_requests = matched_terms.filter(request_terms.frame, "term").select(
        "request_id"
    )
    unmatched_requests = shuffle_join(
        requests_df, matched_requests, "request_id", "left_anti"
    )

    corrections = suggest(model, unmatched_requests, size=1)
    final_requests = materialize(
        shuffle_join(requests_df, corrections, "request_id", "left").selectExpr(
            "request_id",
            "phrase IS NOT NULL AS corrected",
            "coalesce(phrase, text) AS text",
        )
    )
    return shuffle_join(
        final_requests, summarize_hits(index, final_requests, size=1), "request_id"
    ).selectExpr(
        *("request_id", "corrected", "text AS used_text", "total_hits"),
        *("get(ids, 0) AS top_id", "max_score AS top_score"),
    )


def _words_with_neighbours(words: Column) -> Column:
    return transform(
        words,
        lambda word, i: struct(
            i.alias("pos"),
            get(words, i - 1).alias("previous"),
            word.alias("word"),
            get(words, i + 1).alias("next"),
        ),
    )


def _build_bigram_struct(previous_column: str, word_column: str, sign: int) -> Column:
    return struct(
        col(previous_column).alias("previous"),
        col(word_column).alias("word"),
        lit(sign).alias("sign"),
    )
