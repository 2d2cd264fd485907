"""Synthetic documents for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key0",
    "_COPY0",
    "_score0",
    "_clean0",
    "size",
    "draw",
    "label",
    "fingerprint",
    "group",
    "passes",
    "threshold",
    "block",
    "a.b",
)

_SYLLABLES = (
    "an",
    "be",
    "co",
    "di",
    "el",
    "fo",
    "gu",
    "ha",
    "in",
    "jo",
    "ka",
    "lu",
    "me",
    "nö",
)
WORDS = ["the", "of", "and"] + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in "nrst"
]
_WEIGHTS = [1 / rank for rank in range(2, len(WORDS) + 2)]
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("grox", "snivvet", "zurblewump", "plükk")


def generate_text(seed, n_words=80):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    words = random.Random(seed).choices(WORDS, _WEIGHTS, k=n_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_toxic_text(seed, n_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_document(doc_id, text, source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": n_chars,
    }


EDGE_CASE_DOCUMENTS = [
    make_document(-5, None, None),
    make_document(-4, ""),
    make_document(-3, " \t\r\n\v\f"),
    make_document(None, generate_text("no id")),
    make_document(None, generate_text("no id")),
    make_document(None, None, None),
    *[make_document(-2, generate_text("repeated"), "")] * 3,
    make_document(-2, generate_text("same id")),
    make_document(-1, "One", "é"),
    make_document(-6, "one TWO É\0 点検 📎\x1c", "Z"),
    make_document(2**62, generate_text("long", 200_000), "books"),
    make_document(-(2**63), "x" * 30_000),
]


def documents(spark, rows, clashing=False):
    """Create a multi-partition DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing)
    )


def add_conflicting_columns(rows):
    return [row | dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS)) for row in rows]


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def read_table_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_duckdb_query(query, **tables):
    """Run a DuckDB query over Arrow tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table().to_pylist()
