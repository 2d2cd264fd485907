"""End-to-end pipeline tests on known cases, edge cases and empty tables. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagesift.llm import jobs
from pagesift.scratch import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    generate_toxic_text,
    generate_text,
)
from tests.rows import collect_rows

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def write_data_folder(folder, docs=(), labels=()):
    tables = dict(
        documents=(docs, DOCUMENT_SCHEMA),
        labels=(labels, LABEL_SCHEMA),
        embeddings=((), EMBEDDING_SCHEMA),
    )
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        make_document(
            n, generate_text(n) if n % 4 else generate_toxic_text(n), f"s{n % 3}"
        )
        for n in range(300)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(240)] + [{}]
    long_text = generate_text("copied", 3000)
    rows += [
        make_document(300, long_text),
        make_document(301, long_text),
        make_document(302, long_text + " More"),
    ]
    rows += [
        make_document(303, "Mail kim@post.example or call +44 20 7946 0958 today"),
        *EDGE_CASE_DOCUMENTS,
    ]
    folder = write_data_folder(tmp_path, rows, labels)

    docs = input_docs = documents(spark, rows, clashing=True)
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stage(transform(spark, docs, folder))
        outputs[name] = collect_rows(docs)

    def get_doc_ids(stage_name):
        return sorted(
            row["doc_id"] for row in outputs[stage_name] if row["doc_id"] in range(400)
        )

    non_toxic_ids = [n for n in range(300) if n % 4]
    assert get_doc_ids("toxicity") == [*non_toxic_ids, 300, 301, 302, 303]
    assert (
        get_doc_ids("simhash_near_dedup")
        == get_doc_ids("pii")
        == [*non_toxic_ids, 300, 303]
    )
    (redacted,) = (
        row for row in outputs["pii"] if row not in outputs["simhash_near_dedup"]
    )
    assert (redacted["text"], redacted["n_chars"]) == (
        "Mail [EMAIL] or call [PHONE] today",
        34,
    )
    assert get_doc_ids("bpe") == get_doc_ids("mixing") != get_doc_ids("pii")
    assert all(
        r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) for r in outputs["bpe"]
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.simhash_groups,
        jobs.quality_scores,
        jobs.bpe_round_trip,
        jobs.personal_data_spans,
        jobs.cross_entropy_scores,
        jobs.exact_top_products,
        jobs.approximate_neighbours,
        jobs.source_mix,
        jobs.toxicity_scores,
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert collect_rows(job(spark, write_data_folder(tmp_path))) == []
