"""Reference analysis, indexing and reporting jobs; each public method mirrors the same-named job."""

import json
import re
from collections import Counter
from datetime import datetime
from functools import cached_property
from itertools import combinations
from statistics import fmean

from tests.brute_force import text
from tests.brute_force.archive import (
    rank_by_count,
    find_components,
    group_by,
    select_fields,
)
from tests.brute_force.ingest import IngestJobs

FIELDS = ("body", "title", "did_you_mean", "autocomplete")


def extract_field_terms(page, field, stem=True, max_words=5):
    if field == "did_you_mean":
        return text.words(page["body"])
    if field == "autocomplete":
        return [phrase for _, _, phrase in text.shingles(page["body"], max_words)]
    if stem:
        return text.terms(page[field])
    return [word for word in text.words(page[field]) if word not in text.STOP_WORDS]


def postings(pages, fields=FIELDS, **settings):
    for page in pages:
        for field in fields:
            terms = extract_field_terms(page, field, **settings)
            for term, tf in Counter(terms).items():
                yield {
                    "field": field,
                    "term": term,
                    "id": page["id"],
                    "tf": tf,
                    "dl": len(terms),
                }


def count_terms(pages):
    by_term = group_by(
        postings(pages), lambda posting: (posting["field"], posting["term"])
    )
    return {
        key: (len(rows), sum(row["tf"] for row in rows))
        for key, rows in by_term.items()
    }


def compute_field_stats(pages, **settings):
    for field in FIELDS:
        rows = list(postings(pages, [field], **settings))
        yield {
            "field": field,
            "n_docs": len({row["id"] for row in rows}),
            "n_tokens": sum(row["tf"] for row in rows),
            "n_terms": len({row["term"] for row in rows}),
            "n_postings": len(rows),
        }


def field_stats(pages):
    return [
        stats
        | {"avgdl": stats["n_tokens"] / stats["n_docs"] if stats["n_docs"] else None}
        for stats in compute_field_stats(pages)
    ]


def get_thumbnail_paths(page):
    base = re.sub("(?s).*/", "gs://thumbs.example/", page["uri"])
    return [f"{base}/{size}/{page['page']}.png" for size in (100, 300, 600)]


def get_exact_values(page, field):
    if field == "language":
        values = [entry and entry["code"] for entry in page["language"] or []]
    elif field == "created_date":
        values = [page[field].date()]
    else:
        values = (page[field] or []) if field == "tag" else [page[field]]
    return {str(value) for value in values if value is not None}


def within_tolerance(exact, rel_tol):
    return lambda estimate: abs(estimate - exact) <= (
        max(rel_tol * exact, 2) if exact else 0
    )


class IndexJobs(IngestJobs):
    @cached_property
    def word_counts(self):
        return Counter(word for page in self.pages for word in text.words(page["body"]))

    @cached_property
    def documents(self):
        return dict(group_by(self.pages, lambda page: page["uri"]))

    def strip_html(self):
        return [
            {"id": page["id"], "stripped": text.strip(page["body"])}
            for page in self.pages
        ]

    def tokenize_corpus(self):
        for page in self.pages:
            for pos, word in enumerate(text.words(page["body"])):
                yield {"id": page["id"], "pos": pos, "word": word}

    def stem_vocabulary(self):
        return [
            dict(word=w, stem=text.stem(w), occurrences=n)
            for w, n in self.word_counts.items()
        ]

    def remove_stopwords(self):
        return [
            {"id": page["id"], "field": field, "pos": pos, "term": word}
            for page in self.pages
            for field in ("body", "title")
            for pos, word in enumerate(text.words(page[field]))
            if word not in text.STOP_WORDS
        ]

    def analyze_default(self):
        return [
            row | {"term": text.stem(row["term"])} for row in self.remove_stopwords()
        ]

    def shingle_corpus(self):
        for page in self.pages:
            for pos, n_words, term in text.shingles(page["body"]):
                yield {"id": page["id"], "pos": pos, "n_words": n_words, "term": term}

    def build_postings(self):
        return postings(self.pages)

    def term_statistics(self):
        for (field, term), (doc_freq, total_freq) in count_terms(self.pages).items():
            yield {"field": field, "term": term, "df": doc_freq, "ttf": total_freq}

    def top_terms(self):
        for field in ("body", "title"):
            counts = Counter(
                posting["term"] for posting in postings(self.pages, [field])
            )
            for rank, (term, n) in rank_by_count(counts):
                yield {"field": field, "rank": rank, "term": term, "doc_count": n}

    def build_index(self):
        return field_stats(self.pages)

    def compact_index(self):
        return field_stats(self.merge_pages())

    def reindex_with_settings(self):
        for name, settings in (("old", {}), ("new", {"stem": False, "max_words": 3})):
            yield from (
                stats | {"index_name": name}
                for stats in compute_field_stats(self.pages, **settings)
            )

    def refresh_index(self):
        before = count_terms(self.pages)
        after = count_terms(self.merge_pages())
        for key in before.keys() | after.keys():
            old = before.get(key, (0, 0))
            new = after.get(key, (0, 0))
            if old != new:
                columns = (
                    "field",
                    "term",
                    "df_before",
                    "ttf_before",
                    "df_after",
                    "ttf_after",
                )
                yield dict(zip(columns, key + old + new))

    def stream_refresh_index(self):
        return postings(self.merge_pages(), ("body", "title"))

    def create_index(self):
        types = dict.fromkeys(
            ("uri", "mime_type", "filename", "user_id", "tag"), "keyword"
        )
        types |= {"page": "long", "created_date": "date", "language": "nested"}
        analyzers = dict(
            zip(FIELDS, ("default", "default", "didYouMean", "autocomplete"))
        )
        for field, field_type in (types | dict.fromkeys(FIELDS, "text")).items():
            source = "body" if field in FIELDS[2:] else None
            yield {
                "field": field,
                "field_type": field_type,
                "analyzer": analyzers.get(field),
                "copied_from": source,
                "pages_before": 0,
                "pages_after": sum(
                    page[source or field] is not None for page in self.pages
                ),
            }

    def drop_index(self):
        for stage, n_pages in (
            ("loaded", len(self.pages)),
            ("dropped", None),
            ("recreated", 0),
        ):
            yield dict(
                stage=stage,
                index_name="scans",
                present=n_pages is not None,
                n_pages=n_pages,
            )
            yield dict(
                stage=stage,
                index_name="scans_old",
                present=True,
                n_pages=len(self.pages),
            )

    def export_pages_json(self):
        def drop_null_fields(row):
            return row and {
                name: value for name, value in row.items() if value is not None
            }

        def make_json_validator(expected):
            def validate(line):
                parsed = json.loads(line)
                timestamp = parsed["created_date"]
                parsed["created_date"] = datetime.fromisoformat(timestamp)
                return timestamp.endswith("Z") and parsed == expected

            return validate

        for page in self.pages:
            languages = page["language"] and list(
                map(drop_null_fields, page["language"])
            )
            expected = drop_null_fields(page | {"language": languages})
            yield {
                "id": page["id"],
                "members": sorted(expected),
                "doc": make_json_validator(expected),
            }

    def index_exact_fields(self):
        fields = (
            "uri",
            "filename",
            "mime_type",
            "tag",
            "user_id",
            "page",
            "created_date",
        )
        counts = Counter(
            (f, v)
            for page in self.pages
            for f in fields
            for v in get_exact_values(page, f)
        )
        return [dict(field=f, field_value=v, n_pages=n) for (f, v), n in counts.items()]

    def index_nested_languages(self):
        for page in self.pages:
            for pos, entry in enumerate(page["language"] or []):
                yield {"id": page["id"], "pos": pos} | (
                    entry or dict(code=None, confidence=None)
                )

    def thumbnail_urls(self):
        return [
            {"id": page["id"], "thumbnails": get_thumbnail_paths(page)}
            for page in self.pages
        ]

    def thumbnail_collisions(self):
        for path, pages in group_by(
            self.pages, lambda page: get_thumbnail_paths(page)[0]
        ).items():
            uris = {page["uri"] for page in pages}
            owners = {page["user_id"] for page in pages} - {None}
            if len(uris) > 1:
                yield dict(
                    thumbnail=path,
                    n_documents=len(uris),
                    n_owners=len(owners),
                    first_uri=min(uris),
                )

    def assemble_documents(self):
        for uri, pages in self.documents.items():
            pages = sorted(pages, key=lambda page: (page["page"], page["id"]))
            titled_pages = [page for page in pages if page["title"] is not None]
            page_numbers = {page["page"] for page in pages if page["page"] >= 1}
            yield {
                "uri": uri,
                "title": (
                    max(titled_pages, key=lambda p: p["created_date"])["title"]
                    if titled_pages
                    else None
                ),
                "n_pages": len(pages),
                "n_empty": sum(page["body"] == "" for page in pages),
                "last_page": pages[-1]["page"],
                "n_missing": max(page_numbers, default=0) - len(page_numbers),
                "full_text": "\f".join(page["body"] for page in pages),
            }

    def assemble_document_parts(self):
        for (uri, part), pages in group_by(
            self.pages, lambda p: (p["uri"], int(p["page"] / 256))
        ).items():
            page_numbers, _, bodies = zip(
                *sorted((p["page"], p["id"], p["body"]) for p in pages)
            )
            yield dict(
                uri=uri,
                part=part,
                n_pages=len(pages),
                last_page=page_numbers[-1],
                text="\f".join(bodies),
            )

    def language_profile(self):
        entries, primary_counts = [], Counter()
        for page in self.pages:
            languages = [
                e for e in page["language"] or [] if e and e["code"] is not None
            ]
            entries += [entry | select_fields(page, "id uri") for entry in languages]
            if languages:
                primary = max(
                    languages,
                    key=lambda e: (e["confidence"] is not None, e["confidence"] or 0),
                )
                primary_counts[primary["code"]] += 1
        for code, rows in group_by(entries, lambda entry: entry["code"]).items():
            confidences = [
                row["confidence"] for row in rows if row["confidence"] is not None
            ]
            yield {
                "code": code,
                "n_pages": len({row["id"] for row in rows}),
                "n_documents": len({row["uri"] for row in rows}),
                "n_main": primary_counts[code],
                "mean_confidence": fmean(confidences) if confidences else None,
            }

    def spelling_variant_groups(self):
        counts = {
            w: n for w, n in self.word_counts.items() if len(w) >= 6 and w[0].isalpha()
        }
        # Blocking keys: a single edit preserves either the first three or the last two characters.
        blocks = [*group_by(counts, lambda w: w[:3]).values()]
        blocks += group_by(counts, lambda word: word[0] + word[-2:]).values()
        edges = (
            (a, b)
            for block in blocks
            for a, b in combinations(block, 2)
            if abs(len(a) - len(b)) <= 1
            and len(set(a) ^ set(b)) <= 2
            and text.edit_distance(a, b) == 1
        )
        for word, component in find_components(counts, edges).items():
            if len(component) > 1:
                canonical = min(
                    component, key=lambda variant: (-counts[variant], variant)
                )
                yield dict(
                    word=word,
                    head=canonical,
                    occurrences=counts[word],
                    group_size=len(component),
                )

    def linked_documents(self):
        uri_code_pairs = {
            (page["uri"], word)
            for page in self.pages
            for word in text.words(page["body"])
            if re.fullmatch("[a-z][a-z0-9]*", word) and sum(map(str.isdigit, word)) >= 4
        }
        code_groups = group_by(uri_code_pairs, lambda pair: pair[1]).values()
        edges = ((pairs[0][0], uri) for pairs in code_groups for uri, _ in pairs)
        n_codes = Counter(uri for uri, _ in uri_code_pairs)
        for uri, component in find_components(self.documents, edges).items():
            yield dict(
                uri=uri,
                n_codes=n_codes[uri],
                group_uri=min(component),
                group_size=len(component),
            )

    def approx_vocabulary_size(self):
        pages_by_month = group_by(
            self.pages, lambda page: page["created_date"].strftime("%Y-%m")
        )
        for period, pages in (pages_by_month | {"all": self.pages}).items():
            for field in FIELDS:
                if terms := [
                    term for page in pages for term in extract_field_terms(page, field)
                ]:
                    validator = within_tolerance(len(set(terms)), 0.05)
                    yield dict(
                        field=field,
                        period=period,
                        n_tokens=len(terms),
                        approx_terms=validator,
                    )

    def approx_page_lengths(self):
        def get_first_language_code(page):
            entry = (page["language"] or [None])[0]
            return "und" if not entry or entry["code"] is None else entry["code"]

        def make_percentile_validator(lengths, pct):
            return lambda estimate: (
                estimate in lengths
                and 100 * sum(length < estimate for length in lengths)
                <= (pct + 1) * len(lengths)
                and 100 * sum(length <= estimate for length in lengths)
                >= (pct - 1) * len(lengths)
            )

        for code, pages in group_by(self.pages, get_first_language_code).items():
            lengths = [len(text.terms(page["body"])) for page in pages]
            for pct in (5, 25, 50, 75, 95, 99):
                validator = make_percentile_validator(lengths, pct)
                yield {
                    "code": code,
                    "pct": pct,
                    "n_pages": len(pages),
                    "approx_length": validator,
                }
