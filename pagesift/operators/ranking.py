"""Batch BM25 scoring (Robertson and Zaragoza, 2009) for a DataFrame of queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    sequence,
    sort_array,
    when,
)

from pagesift.functions.values import round_score
from pagesift.index.base import Index
from pagesift.index.settings import BODY, RANKED_FIELDS
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.partitioning import shard_by_hash
from pagesift.operators.questions import DistinctQueries, Requests
from pagesift.operators.top_k import top_k, top_k_with_total
from pagesift.scratch import materialize

K1 = 1.2
B = 0.75
TOP_HITS = 10

# Up to this many (query term, posting) pairs, all hits are scored without MaxScore pruning.
DIRECT_PAIRS_SETTING = "spark.pagesift.directPairs"
DEFAULT_DIRECT_PAIRS = 50_000_000
# The impact tier is part of the join key, so a query never joins the low-impact tiers it prunes.
_TIERS_PER_UNIT = 16
# Scores are rounded, so a page this far below a score threshold may still tie with it.
_ROUNDING_TOLERANCE = 2e-6


def build_full_text_queries(
    index: Index, requests: Requests, **extra_columns: Column
) -> DistinctQueries:
    """Deduplicate requests, ignoring case, word order, punctuation and stop words."""
    words = index.settings.content_words(col("text"))
    return DistinctQueries(
        index.spark, requests, words=sort_array(words), **extra_columns
    )


class BM25Ranker:
    """Ranks the pages that contain any of the ``words`` of each ``query``.

    A page takes the score of its ``best_field``; ties go to the earlier entry in ``fields``. Hits
    can include ``page_columns`` and be filtered to pages that equal the query on the ``same``
    columns or meet a ``condition`` on query and page columns. Statistics always cover the full index.
    """

    def __init__(
        self,
        index: Index,
        queries: DataFrame,
        fields: Sequence[str] = (BODY,),
        *,
        page_columns: Sequence[str] = (),
        same: Sequence[str] = (),
        condition: Column | None = None,
    ):
        self._fields = fields = tuple(dict.fromkeys(fields))
        if not set(fields) <= set(RANKED_FIELDS):
            raise ValueError(f"Only {RANKED_FIELDS} can be ranked, not {fields}")
        self._hit_key = ("query", "id", *page_columns)
        self._join_key = ("field", "term", *same)
        self._condition = condition

        term = explode(index.settings.stems(col("words")))
        query_terms = queries.withColumn("term", term).drop("words")
        terms = SizedLookup.store(query_terms.groupBy(*query_terms.columns).count())
        postings, page_counts, lengths = index.excerpt(terms, *fields)
        field_stats = {
            field: (n_docs, n_tokens) for field, n_docs, n_tokens in lengths.collect()
        }
        self._postings = _with_impacts(postings, field_stats)
        doc_freqs = terms.derive(lambda _: page_counts, growth=len(fields))
        self._terms = terms.derive(
            lambda t: _with_term_weights(doc_freqs.join(t, "term"), field_stats),
            len(fields),
        )
        self._most_pairs = terms.n_rows * sum(
            n_docs for n_docs, _ in field_stats.values()
        )

        # Join the postings to their pages only when page columns are needed.
        self._scoped = self._postings
        if page_columns or same or condition is not None:
            page_ids = SizedLookup.measure(self._postings.select("id"))
            pages = page_ids.sift(index.searchable_pages(page_ids), "id")
            self._scoped = shuffle_join(self._postings, pages, "id")
        if same:
            self._scoped = terms.sift(self._scoped, ["term", *same])

    def hits(self) -> DataFrame:
        """Return all hits, sharded by page: ``query, id``, the page columns, ``score, best_field``."""
        return self._hits(self._terms)

    def best(self, size: int = TOP_HITS) -> DataFrame:
        """Return each query's top hits by score, then id, with ``rank`` and ``total_hits``."""
        conf = self._postings.sparkSession.conf
        max_direct_pairs = int(
            conf.get(DIRECT_PAIRS_SETTING, str(DEFAULT_DIRECT_PAIRS))
        )
        # A per-query condition may exclude a term's top pages, so they give no pruning threshold.
        if self._most_pairs > max_direct_pairs and self._condition is None:
            self._terms = SizedLookup.store(self._terms.frame)
            if (self._terms.frame.agg(F.sum("df")).first()[0] or 0) > max_direct_pairs:
                return self._best_by_max_score(size)
        top_hits = top_k_with_total(self.hits(), ["query"], _order_by_score(), size)
        return top_hits.withColumnRenamed("total", "total_hits")

    def _best_by_max_score(self, size: int) -> DataFrame:
        """Compute ``best`` with MaxScore pruning (Turtle and Flood, 1995).

        Each term's top pages give every query a score threshold that ``size`` pages reach. A page is
        pruned unless its rarest term plus the upper bounds of all more frequent terms reaches it.
        """
        join_key = self._join_key
        page_columns = self._hit_key[1:]
        postings = materialize(self._scoped.select(*join_key, *page_columns, "impact"))
        impact_order = [desc("impact"), "id"]
        top_postings = materialize(top_k(postings, join_key, impact_order, size))
        seed_hits = self._scores(
            shard_by_hash(self._matches(self._terms, top_postings), "id")
        )
        thresholds = top_k(seed_hits, ["query"], _order_by_score(), size).filter(
            col("rank") == size
        )
        aggregates = F.max("impact").alias("peak"), count("*").alias("n_pages")
        term_stats = materialize(postings.groupBy(*join_key).agg(*aggregates))
        terms = SizedLookup.store(
            _with_min_impacts(self._terms.join(term_stats, join_key), thresholds)
        )

        matches = shard_by_hash(self._contending_matches(terms, postings), "id")
        top_hits = top_k(
            self._scores(matches), ["query"], _order_by_score(), size
        ).drop("shard")
        return shuffle_join(top_hits, self._total_hits(terms, postings), "query")

    def _contending_matches(self, terms: SizedLookup, postings: DataFrame) -> DataFrame:
        """Return all matches for pages where at least one term reaches its ``least_impact``."""
        join_key = self._join_key
        columns = (*self._hit_key, "field", "weight", "impact")
        tiers = sequence(
            _impact_tier(greatest("least_impact", lit(0))), _impact_tier(col("peak"))
        )
        tiered_terms = terms.frame.filter("least_impact <= peak").withColumn(
            "tier", explode(tiers)
        )
        tiered_postings = postings.withColumn("tier", _impact_tier(col("impact")))
        high_impact = (
            SizedLookup.store(tiered_terms)
            .join(tiered_postings, [*join_key, "tier"])
            .filter("impact >= least_impact")
        )
        high_impact = materialize(high_impact.select(*columns))

        pruned_terms = terms.derive(lambda df: df.filter("least_impact > 0"))
        probes = SizedLookup.store(
            pruned_terms.join(high_impact.select("query", "id").distinct(), "query")
        )
        low_impact = probes.join(postings, [*join_key, "id"]).filter(
            "impact < least_impact"
        )
        return high_impact.union(low_impact.select(*columns))

    def _total_hits(self, terms: SizedLookup, postings: DataFrame) -> DataFrame:
        """Count hits per query, using the page count for one term or ORing 64-bit bitmaps for several."""
        join_key = self._join_key
        single_term_counts = terms.frame.filter("n_terms = 1").select(
            "query", "n_pages"
        )
        multi_term_queries = terms.derive(
            lambda df: df.filter("n_terms > 1").select("query", *join_key)
        )
        page_ordinal = dense_rank().over(Window.partitionBy("shard").orderBy("id"))
        bitmaps = (
            shard_by_hash(
                multi_term_queries.sift(postings.select(*join_key, "id"), join_key),
                "id",
            )
            .withColumn("number", page_ordinal)
            .groupBy("shard", expr("number DIV 64 AS word"), *join_key)
            .agg(expr("bit_or(shiftleft(1L, number % 64)) AS bits"))
        )
        grouped_bitmaps = multi_term_queries.join_once(bitmaps, join_key).groupBy(
            "shard", "word", "query"
        )
        multi_term_counts = grouped_bitmaps.agg(expr("bit_count(bit_or(bits))")).drop(
            "shard", "word"
        )
        return (
            single_term_counts.union(multi_term_counts)
            .groupBy("query")
            .agg(F.sum("n_pages").alias("total_hits"))
        )

    def _hits(self, terms: SizedLookup) -> DataFrame:
        """Score all hits. If the terms can be broadcast, shuffle the postings before the join fans out."""
        if terms.is_small:
            return self._scores(self._matches(terms, shard_by_hash(self._scoped, "id")))
        return self._scores(shard_by_hash(self._matches(terms, self._scoped), "id"))

    def _matches(self, terms: SizedLookup, postings: DataFrame) -> DataFrame:
        matches = terms.join(postings, self._join_key)
        return matches if self._condition is None else matches.filter(self._condition)

    def _scores(self, matches: DataFrame) -> DataFrame:
        """Aggregate matches partitioned with ``shard_by_hash`` into scored hits."""
        term_score = col("weight") * col("impact")
        field_scores = {
            f"{field}_score": round_score(
                F.sum(when(col("field") == field, term_score))
            )
            for field in self._fields
        }
        score = greatest(*field_scores, lit(None))
        best_field = coalesce(
            *(when(col(f"{f}_score") == score, f) for f in self._fields)
        )
        return (
            matches.groupBy("shard", *self._hit_key)
            .agg(*(aggregate.alias(name) for name, aggregate in field_scores.items()))
            .withColumns({"score": score, "best_field": best_field})
            .drop(*field_scores)
        )


def _lookup_by_field(values: dict[str, float]) -> Column:
    cases = (when(col("field") == field, value) for field, value in values.items())
    return coalesce(*cases, lit(None).cast("double"))


def _with_term_weights(
    terms: DataFrame, field_stats: dict[str, tuple[int, int]]
) -> DataFrame:
    """Add each term's page-independent ``weight``: its query term frequency times its IDF."""
    n_docs = _lookup_by_field(
        {field: n_pages for field, (n_pages, _) in field_stats.items()}
    )
    idf = log(1 + (n_docs - col("df") + 0.5) / (col("df") + 0.5))
    return terms.withColumn("weight", col("count") * idf).drop("count")


def _with_impacts(
    postings: DataFrame, field_stats: dict[str, tuple[int, int]]
) -> DataFrame:
    """Replace ``tf`` and ``dl`` with ``impact``, the query-independent BM25 term frequency factor."""
    avgdl = _lookup_by_field(
        {
            field: n_tokens / max(n_pages, 1)
            for field, (n_pages, n_tokens) in field_stats.items()
        }
    )
    saturation = col("tf") + K1 * (1 - B + B * col("dl") / avgdl)
    return postings.withColumn("impact", col("tf") * (K1 + 1) / saturation).drop(
        "tf", "dl"
    )


def _with_min_impacts(terms: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the minimum impact a term needs for a page with no rarer terms to reach the query's threshold."""
    with_thresholds = shuffle_join(
        terms, thresholds.select("query", "score"), "query", "left"
    )
    upper_bound = col("weight") * col("peak")
    frequency_window = Window.partitionBy("query", "field").orderBy(
        desc("n_pages"), "term"
    )
    preceding_bound = F.sum(upper_bound).over(frequency_window) - upper_bound
    required_score = coalesce("score", lit(0.0)) - _ROUNDING_TOLERANCE - preceding_bound
    n_terms = count("*").over(Window.partitionBy("query"))
    new_columns = {"least_impact": required_score / col("weight"), "n_terms": n_terms}
    return with_thresholds.withColumns(new_columns).drop("score")


def _impact_tier(impact: Column) -> Column:
    return floor(impact * _TIERS_PER_UNIT)


def _order_by_score() -> list[Column]:
    return [desc("score"), asc("id")]
