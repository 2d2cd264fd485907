"""Tests that ingestion shuffles file contents only when necessary."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from pagesift import ingest_files
from pagesift.operators.joins import BROADCAST_SETTING, SizedLookup
from pagesift.plans import inputs
from pagesift.sources.storage import TableStorage
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    frame,
    make_ocr_payload,
    scan_object,
)
from tests.rows import measure_shuffle_bytes
from tests.test_footprint import PAGES

# Synthetic scans: each is a single page that concatenates the random text of ten test pages.
BODIES = {
    f"gs://scans/{n}.pdf": " ".join(row["body"] for row in PAGES[n : n + 10])
    for n in range(0, len(PAGES), 10)
}
TEXT_BYTES = sum(map(len, BODIES.values()))


def make_result_file(uri, body, suffix=".json", minutes=0):
    return {
        "path": uri + suffix,
        "modified_at": timestamp_at(minutes),
        "payload": make_ocr_payload(uri, body),
    }


FILES = [make_result_file(uri, body) for uri, body in BODIES.items()]


def make_evenly_split_storage(spark, data_dir, files):
    """Create storage backed by a table with one input split per core."""
    cores = spark.sparkContext.defaultParallelism
    (table_dir := data_dir / "ocr_files.parquet").mkdir()
    for n in range(cores):
        pq.write_table(
            make_arrow_table("ocr_files", files[n::cores]), table_dir / f"{n}.parquet"
        )
    return inputs.get_result_storage(spark, str(data_dir))


def run_ingest(storage, uris, index):
    objects = frame(index.spark, "scan_objects", map(scan_object, uris))
    ingest_files(
        storage,
        "**",
        objects,
        index,
        inputs.get_rejects_table_name(index),
        inputs.NO_REFRESH_OPTIONS,
    )


@pytest.mark.parametrize("session, limit", [("spark", 0.2), ("large_spark", 1.5)])
def test_merge_shuffles_only_rescanned_pages(request, tmp_path, session, limit):
    spark = request.getfixturevalue(session)
    uri = "gs://scans/0.pdf"
    storage = make_evenly_split_storage(
        spark, tmp_path, [*FILES, make_result_file(uri, "rescan", "-2.json", 1)]
    )
    index = inputs.create_empty_index(spark)
    assert (
        measure_shuffle_bytes(spark, lambda: run_ingest(storage, BODIES, index))
        / TEXT_BYTES
        < limit
    )
    stored = index.pages().select("uri", "body").collect()
    assert sorted(map(tuple, stored)) == sorted((BODIES | {uri: "rescan"}).items())


def test_ingest_deduplicates_repeated_files_and_objects(spark):
    storage = TableStorage(frame(spark, "ocr_files", [*FILES[:3], FILES[0]]))
    uris = list(BODIES)[:3]
    index = inputs.create_empty_index(spark)
    run_ingest(storage, [*uris, uris[1]], index)
    assert sorted(row.uri for row in index.pages().collect()) == uris


def test_single_split_input_is_repartitioned_across_cores(spark):
    files = TableStorage(frame(spark, "ocr_files", FILES).coalesce(1)).read("**")
    partition_sizes = [
        size for _, size in files.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(FILES)
    assert 2 * len(partition_sizes) >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "n_wanted, broadcast_bytes", [(30, 2000), (30, -1), (40, 2000), (2, -1)]
)
def test_select_in_place_drops_bloom_filter_false_positives(
    spark, monkeypatch, n_wanted, broadcast_bytes
):
    monkeypatch.setattr("pagesift.operators.joins._BLOOM_WORDS", 1)
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, broadcast_bytes)
    keys = [None, *map(str, range(50))]
    df = session.createDataFrame(list(enumerate(keys)) * 2, "number long, key string")
    lookup = SizedLookup.measure(
        session.createDataFrame(zip([*keys[:n_wanted], "0"]), "key string")
    )
    selected = lookup.select_in_place(df, "key").collect()
    assert sorted(map(tuple, selected)) == sorted(list(enumerate(keys))[1:n_wanted] * 2)
