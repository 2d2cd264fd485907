"""Reference search and suggestion jobs; each public method mirrors the same-named job."""

import math
import re
from bisect import bisect_left
from collections import Counter
from functools import cached_property
from itertools import pairwise

from tests.brute_force import text
from tests.brute_force.archive import rank_by_count, group_by, select_fields, rank_items
from tests.brute_force.indexing import (
    IndexJobs,
    within_tolerance,
    get_exact_values,
    postings,
    get_thumbnail_paths,
)

EXACT_FILTERS = (
    "user_id uri filename tag page_from page_to created_from created_to".split()
)


class BM25Scorer:
    """Score pages against a query using BM25 on a single field."""

    def __init__(self, pages, field="body"):
        rows = list(postings(pages, [field]))
        self.by_term = group_by(rows, lambda row: row["term"])
        self.n_pages = len({row["id"] for row in rows})
        self.avgdl = sum(row["tf"] for row in rows) / max(self.n_pages, 1)

    def __call__(self, query):
        scores = Counter()
        for term in text.terms(query):
            doc_freq = len(self.by_term[term])
            for row in self.by_term[term]:
                idf = math.log(1 + (self.n_pages - doc_freq + 0.5) / (doc_freq + 0.5))
                norm = 1.2 * (0.25 + 0.75 * row["dl"] / self.avgdl)
                scores[row["id"]] += idf * row["tf"] * 2.2 / (row["tf"] + norm)
        return {page_id: round(score, 6) for page_id, score in scores.items()}


def get_top_hits(scores):
    return [
        {"rank": rank, "id": page_id, "score": score, "total_hits": len(scores)}
        for rank, (page_id, score) in rank_by_count(scores)
    ]


def matches_exact_filters(search, page):
    predicates = {
        "tag": lambda tag: tag in (page["tag"] or []),
        "page_from": lambda first: page["page"] >= first,
        "page_to": lambda last: page["page"] <= last,
        "created_from": lambda start: page["created_date"] >= start,
        "created_to": lambda end: page["created_date"] < end,
    }
    return all(
        (
            predicates[name](search[name])
            if name in predicates
            else page[name] == search[name]
        )
        for name in EXACT_FILTERS
        if search[name] is not None
    )


def has_language_filter(search):
    return search["language_code"] is not None or search["min_confidence"] is not None


def get_matching_languages(search, page):
    code = search["language_code"]
    min_confidence = search["min_confidence"]
    return [
        entry
        for entry in filter(None, page["language"] or [])
        if code in (None, entry["code"])
        and (
            min_confidence is None
            or (
                entry["confidence"] is not None
                and entry["confidence"] >= min_confidence
            )
        )
    ]


def matches_all_filters(search, page):
    matches_language = not has_language_filter(search) or get_matching_languages(
        search, page
    )
    return matches_exact_filters(search, page) and matches_language


def find_match_spans(plain_text, query):
    tokens = (
        (text.lower(plain_text[start:end]), (start, end))
        for start, end in text.find_word_spans(plain_text)
    )
    terms = set(text.terms(query))
    return [
        span for w, span in tokens if w not in text.STOP_WORDS and text.stem(w) in terms
    ]


def make_fragment_validator(body, query):
    """Return a predicate that validates highlight fragments.

    Fragments must be ordered, non-overlapping and aligned to word boundaries, with every match
    in them highlighted.
    """

    def validate(fragments):
        plain_text = text.strip(body)
        matches = find_match_spans(plain_text, query)
        word_starts, word_ends = map(set, zip(*text.find_word_spans(plain_text)))

        def highlight_span(start, end):
            snippet = plain_text[start:end]
            span_matches = [m for m in matches if start <= m[0] < end]
            for a, b in reversed(span_matches):
                snippet = f"{snippet[: a - start]}<em>{plain_text[a:b]}</em>{snippet[b - start :]}"
            is_valid_length = end - start <= 100 or span_matches == [(start, end)]
            return snippet if span_matches and is_valid_length else None

        end = n_highlighted = 0
        for fragment in fragments:
            n_highlighted += fragment.count("</em>")
            length = len(fragment) - len("<em></em>") * fragment.count("</em>")
            candidate_starts = (
                s for s in sorted(word_starts) if s >= end and s + length in word_ends
            )
            start = next(
                (
                    s
                    for s in candidate_starts
                    if highlight_span(s, s + length) == fragment
                ),
                None,
            )
            if start is None:
                return False
            end = start + length
        return len(fragments) == 5 or (
            0 < len(fragments) < 5 and n_highlighted == len(matches)
        )

    return validate


class ReferenceJobs(IndexJobs):
    """Reference implementations of all jobs whose expected rows can be specified.

    A callable in a row is a predicate for a field with more than one acceptable value.
    """

    @cached_property
    def _score(self):
        return BM25Scorer(self.pages)

    @cached_property
    def pages_by_phrase(self):
        by_term = group_by(
            postings(self.pages, ["autocomplete"]), lambda row: row["term"]
        )
        return {term: {row["id"] for row in rows} for term, rows in by_term.items()}

    @cached_property
    def _sorted_phrases(self):
        return sorted(self.pages_by_phrase)

    @cached_property
    def _words_by_shape(self):
        return group_by(self.word_counts, lambda word: (word[0], len(word)))

    @cached_property
    def _pair_counts(self):
        return Counter(
            bigram
            for page in self.pages
            for bigram in pairwise(text.words(page["body"]))
        )

    def _results(self, query):
        for hit in get_top_hits(self._score(query)):
            page = self.page_by_id[hit["id"]]
            display_fields = dict(
                fragments=make_fragment_validator(page["body"], query),
                thumbnails=get_thumbnail_paths(page),
            )
            yield page | hit | display_fields

    def _starting_with(self, prefix):
        """Map each term that starts with the prefix to the IDs of the pages containing it."""
        if prefix is None:
            return {}
        bounds = (
            bisect_left(self._sorted_phrases, prefix + suffix)
            for suffix in ("", chr(0x10FFFF))
        )
        return {
            term: self.pages_by_phrase[term]
            for term in self._sorted_phrases[slice(*bounds)]
        }

    def _near(self, word):
        """Yield ``(candidate, edits, similarity)`` for each fuzzy or exact match of the word."""
        for length in range(len(word) - 2, len(word) + 3):
            for candidate in self._words_by_shape[word[0], length]:
                if candidate == word or (
                    len(word) >= 4 and len(set(word) ^ set(candidate)) <= 4
                ):
                    edits = text.edit_distance(word, candidate)
                    similarity = 1 - edits / min(len(word), len(candidate))
                    if edits <= 2 and similarity >= 0.5:
                        yield candidate, edits, similarity

    def _candidates(self, word):
        fuzzy_matches = [] if word in self.word_counts else self._near(word)
        rows = [
            dict(
                word=word,
                candidate=c,
                edits=e,
                similarity=s,
                df=len(self.pages_by_phrase[c]),
            )
            for c, e, s in fuzzy_matches
        ]
        top_candidates = rank_items(
            rows, lambda row: (-row["similarity"], -row["df"], row["candidate"]), 5
        )
        return [row | {"rank": rank} for rank, row in top_candidates]

    def _suggestions(self, query, in_context=False):
        counts = self.word_counts
        words = text.words(query)
        scores = {}
        smoothed_total = counts.total() + len(counts)

        def estimate_probability(previous_word, word):
            unigram_prob = (counts[word] + 1) / smoothed_total
            if previous_word is None or not in_context:
                return unigram_prob
            bigram_count = self._pair_counts[previous_word, word]
            return (
                bigram_count / counts[previous_word]
                if bigram_count
                else 0.4 * unigram_prob
            )

        for word_pos, word in enumerate(words):
            for row in self._candidates(word):
                phrase = [*words[:word_pos], row["candidate"], *words[word_pos + 1 :]]
                log_probs = (
                    math.log(
                        (row["similarity"] if pos == word_pos else 0.95)
                        * estimate_probability(*bigram)
                    )
                    for pos, bigram in enumerate(pairwise([None, *phrase]))
                )
                scores[" ".join(phrase)] = round(sum(log_probs), 6)
        return [
            dict(rank=rank, phrase=p, score=s)
            for rank, (p, s) in rank_by_count(scores, 5)
        ]

    def _per_search(self, run_query):
        return [
            select_fields(s, "search_id") | row
            for s in self.searches
            for row in run_query(s)
        ]

    def _per_request(self, kind, run_query):
        return [
            select_fields(r, "request_id") | row
            for r in self.requests_of(kind)
            for row in run_query(r)
        ]

    def match_search(self):
        return self._per_search(
            lambda s: (
                {"id": i, "score": score} for i, score in self._score(s["text"]).items()
            )
        )

    def top_hits(self):
        def run_query(request):
            scores = self._score(request["text"])
            ids = [hit["id"] for hit in get_top_hits(scores)]
            yield dict(
                total_hits=len(scores),
                max_score=max(scores.values(), default=None),
                ids=ids,
            )

        return self._per_request("match", run_query)

    def approx_hit_counts(self):
        def run_query(request):
            validator = within_tolerance(len(self._score(request["text"])), 0.1)
            yield {
                "n_terms": len(set(text.terms(request["text"]))),
                "approx_hits": validator,
            }

        return self._per_request("match", run_query)

    def search_with_highlights(self):
        columns = (
            "rank id score total_hits uri page created_date user_id filename title tag mime_type "
            "fragments thumbnails"
        )
        return self._per_request(
            "match",
            lambda r: (select_fields(h, columns) for h in self._results(r["text"])),
        )

    def highlight_hits(self):
        def run_query(search):
            for hit in self._results(search["text"]):
                matches = find_match_spans(text.strip(hit["body"]), search["text"])
                yield select_fields(hit, "id fragments") | {"n_matches": len(matches)}

        return self._per_search(run_query)

    def multi_match_search(self):
        title_scorer = BM25Scorer(self.pages, "title")

        def run_query(search):
            body_scores = self._score(search["text"])
            title_scores = title_scorer(search["text"])
            for hit in get_top_hits(
                {
                    i: max(body_scores.get(i, 0), title_scores.get(i, 0))
                    for i in body_scores | title_scores
                }
            ):
                yield hit | {
                    "best_field": (
                        "body"
                        if body_scores.get(hit["id"]) == hit["score"]
                        else "title"
                    )
                }

        return self._per_search(run_query)

    def ingest_then_search(self):
        pages = {page["id"]: page for page in self.ingest_batch()}
        scorer = BM25Scorer(pages.values())

        def run_query(search):
            for hit in get_top_hits(scorer(search["text"])):
                page = pages[hit["id"]]
                yield hit | select_fields(page, "uri page title") | {
                    "thumbnails": get_thumbnail_paths(page)
                }

        return self._per_search(run_query)

    def filtered_search(self):
        def run_query(search):
            scores = self._score(search["text"]).items()
            filtered_scores = {
                i: score
                for i, score in scores
                if matches_all_filters(search, self.page_by_id[i])
            }
            return [
                hit | select_fields(self.page_by_id[hit["id"]], "uri page")
                for hit in get_top_hits(filtered_scores)
            ]

        return self._per_search(run_query)

    def _owned_by(self, user_id):
        return {
            p["id"]
            for p in self.pages
            if user_id is not None and p["user_id"] == user_id
        }

    def search_own_pages(self):
        def run_query(request):
            owned_ids = self._owned_by(request["user_id"])
            return get_top_hits(
                {
                    i: s
                    for i, s in self._score(request["text"]).items()
                    if i in owned_ids
                }
            )

        return self._per_request("match", run_query)

    def search_documents(self):
        def run_query(search):
            scores = self._score(search["text"])
            documents = group_by(
                map(self.page_by_id.get, scores), lambda page: page["uri"]
            )
            doc_scores = {
                uri: max(scores[p["id"]] for p in pages)
                for uri, pages in documents.items()
            }
            for rank, (uri, score) in rank_by_count(doc_scores):
                yield {
                    "rank": rank,
                    "uri": uri,
                    "score": score,
                    "best_page": min(
                        p["page"] for p in documents[uri] if scores[p["id"]] == score
                    ),
                    "hit_pages": sorted(page["page"] for page in documents[uri]),
                    "total_documents": len(doc_scores),
                }

        return self._per_search(run_query)

    def search_facets(self):
        def run_query(search):
            hits = list(map(self.page_by_id.get, self._score(search["text"])))
            for facet in ("tag", "user_id", "filename", "language"):
                counts = Counter(
                    value for page in hits for value in get_exact_values(page, facet)
                )
                for rank, (value, n) in rank_by_count(counts):
                    yield {
                        "facet": facet,
                        "rank": rank,
                        "facet_value": value,
                        "doc_count": n,
                    }

        return self._per_search(run_query)

    def phrase_search(self):
        def run_query(search):
            phrase = text.words(search["text"])
            for page in self.pages if phrase else ():
                words = text.words(page["body"])
                starts = [
                    pos
                    for pos in range(len(words))
                    if words[pos : pos + len(phrase)] == phrase
                ]
                if starts:
                    yield {
                        "id": page["id"],
                        "occurrences": len(starts),
                        "first_pos": starts[0],
                    }

        return self._per_search(run_query)

    def fuzzy_search(self):
        def run_query(search):
            query_words = set(text.words(search["text"])) - text.STOP_WORDS
            expansions = [
                {candidate: edits for candidate, edits, _ in self._near(word)}
                for word in query_words
            ]
            for page in self.pages if query_words else ():
                distances = [
                    [variants[w] for w in text.words(page["body"]) if w in variants]
                    for variants in expansions
                ]
                if all(distances):
                    yield {"id": page["id"], "edits": sum(map(min, distances))}

        return self._per_search(run_query)

    def filter_exact_fields(self):
        def run_query(search):
            has_filters = any(search[name] is not None for name in EXACT_FILTERS)
            return [
                select_fields(p, "id uri page")
                for p in self.pages
                if has_filters and matches_exact_filters(search, p)
            ]

        return self._per_search(run_query)

    def filter_nested_languages(self):
        def run_query(search):
            for page in self.pages if has_language_filter(search) else ():
                if entries := get_matching_languages(search, page):
                    confidences = {entry["confidence"] for entry in entries} - {None}
                    yield {
                        "id": page["id"],
                        "confidence": max(confidences, default=None),
                    }

        return self._per_search(run_query)

    def suggest_candidates(self):
        query_words = {
            word for r in self.requests_of("suggest") for word in text.words(r["text"])
        }
        return [row for word in query_words for row in self._candidates(word)]

    def suggest_phrases(self):
        return self._per_request("suggest", lambda r: self._suggestions(r["text"]))

    def suggest_in_context(self):
        return self._per_request(
            "suggest", lambda r: self._suggestions(r["text"], in_context=True)
        )

    def search_with_suggestions(self):
        columns = "rank id uri page score total_hits fragments thumbnails"

        def run_query(request):
            for hit in self._results(request["text"]):
                yield select_fields(hit, columns) | {"section": "hit", "phrase": None}
            for suggestion in self._suggestions(request["text"]):
                yield dict.fromkeys(columns.split()) | suggestion | {
                    "section": "suggestion"
                }

        return self._per_request("suggest", run_query)

    def search_with_correction(self):
        def run_query(request):
            corrections = (
                []
                if self._score(request["text"])
                else self._suggestions(request["text"])
            )
            effective_query = (
                corrections[0]["phrase"] if corrections else request["text"]
            )
            top_hit = [*get_top_hits(self._score(effective_query)), {}][0]
            yield {
                "corrected": bool(corrections),
                "used_text": effective_query,
                "total_hits": top_hit.get("total_hits", 0),
                "top_id": top_hit.get("id"),
                "top_score": top_hit.get("score"),
            }

        return self._per_request("suggest", run_query)

    def prefix_search(self):
        def run_query(search):
            ids = set().union(*self._starting_with(search["prefix"]).values())
            return [{"id": page_id, "score": 1.0} for page_id in ids]

        return self._per_search(run_query)

    def _autocomplete(self, prefix):
        """Return the hit count, the first 10 page IDs, and the top terms with their page counts."""
        terms = self._starting_with(prefix)
        ids = sorted(set().union(*terms.values()))
        return (
            len(ids),
            ids[:10],
            rank_by_count({term: len(pages) for term, pages in terms.items()}),
        )

    def autocomplete_search(self):
        def run_query(request):
            total, ids, terms = self._autocomplete(request["text"])
            row = {"id": None, "term": None, "doc_count": None, "total_hits": total}
            for rank, page_id in enumerate(ids, 1):
                yield row | {"section": "hit", "rank": rank, "id": page_id}
            for rank, (term, n) in terms:
                yield row | {
                    "section": "term",
                    "rank": rank,
                    "term": term,
                    "doc_count": n,
                }

        return self._per_request("autocomplete", run_query)

    def autocomplete_own_pages(self):
        def run_query(request):
            owned_ids = self._owned_by(request["user_id"])
            terms = self._starting_with(request["text"])
            counts = {
                term: len(ids & owned_ids)
                for term, ids in terms.items()
                if ids & owned_ids
            }
            return [
                dict(rank=rank, term=term, doc_count=n)
                for rank, (term, n) in rank_by_count(counts)
            ]

        return self._per_request("autocomplete", run_query)

    def autocomplete_terms(self):
        matching_ids = set().union(*self._starting_with("q").values())
        for pattern in ("q.*", "q[^ ]* [^ ]+", "re.*"):
            counts = {
                term: len(ids & matching_ids)
                for term, ids in self.pages_by_phrase.items()
                if re.fullmatch(pattern, term) and ids & matching_ids
            }
            top_terms = rank_by_count(counts)
            other_count = sum(counts.values()) - sum(n for _, (_, n) in top_terms)
            for rank, (term, n) in top_terms:
                yield dict(
                    pattern=pattern,
                    rank=rank,
                    term=term,
                    doc_count=n,
                    other_count=other_count,
                )

    def completion_table(self):
        prefix_term_pairs = {
            (term[:n], term) for term in self.pages_by_phrase for n in range(1, 6)
        }
        for prefix, pairs in group_by(prefix_term_pairs, lambda pair: pair[0]).items():
            for rank, (term, n) in rank_by_count(
                {t: len(self.pages_by_phrase[t]) for _, t in pairs}
            ):
                yield {"prefix": prefix, "rank": rank, "term": term, "doc_count": n}

    def stream_search_requests(self):
        for request in self.requests:
            kind = request["kind"]
            total = 0
            ids = []
            suggestions = []
            if kind in ("match", "suggest"):
                scores = self._score(request["text"])
                total = len(scores)
                ids = [hit["id"] for hit in get_top_hits(scores)]
            if kind == "suggest":
                suggestions = [
                    row["phrase"] for row in self._suggestions(request["text"])
                ]
            if kind == "autocomplete":
                total, ids, terms = self._autocomplete(request["text"])
                suggestions = [term for _, (term, _) in terms]
            yield select_fields(request, "request_id") | dict(
                total_hits=total, ids=ids, proposals=suggestions
            )

    def stream_search_alerts(self):
        updates = self._ordered_updates()

        def run_query(search):
            terms = set(text.terms(search["text"]))
            matching_updates = [
                u for u in updates if terms & set(text.terms(u["body"]))
            ]
            filtered_updates = (
                update
                for update in matching_updates
                if matches_all_filters(search, update)
            )
            for (uri, page), rows in group_by(
                filtered_updates, lambda u: (u["uri"], u["page"])
            ).items():
                yield {
                    "uri": uri,
                    "page": page,
                    "first_update_id": rows[0]["update_id"],
                    "first_matched": rows[0]["created_date"],
                    "n_updates": len(rows),
                }

        return self._per_search(run_query)
