"""Tests for file reads, custom JSON Pointer keys and batch ingestion, using synthetic files."""

import bz2
import gzip
import os
import zlib

import pytest

from pagesift import (
    FileStorage,
    IngestOptions,
    Settings,
    StoredIndex,
    TableStorage,
    ingest_files,
    search,
)
from pagesift.operators.envelopes import validate
from pagesift.operators.ingest import FileValidation, retry_rejected, sync_metadata
from pagesift.operators.json_documents import extract_keys
from pagesift.operators.upserts import stamp_updates
from pagesift.sources.compression import unpack
from tests.builders import (
    timestamp_at,
    frame,
    make_page,
    make_ocr_payload,
    scan_object,
    update,
)
from tests.rows import assert_same_rows, collect_rows

A, B = "gs://scans/a.pdf", "gs://scans/b.pdf"
FILES = {
    "out/new.json": make_ocr_payload(A, "newer engine log").encode(),
    "out/deep/er/old.json.gz": gzip.compress(
        make_ocr_payload(A, "older text", "second page").encode()
    ),
    "out/_hidden [1] 100%.json": make_ocr_payload(B, "hidden\r\nname").encode(),
    "out/.empty.json": b"",
    "out/deep/cut.zip": b"PK",
    "other/unrelated.json": b"{}",
}
NO_REFRESH = IngestOptions(clock=timestamp_at(99), refresh=False)


@pytest.fixture
def storage(spark, tmp_path):
    for age, (name, content) in enumerate(FILES.items()):
        file = tmp_path / "bucket" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (0, timestamp_at(-age).timestamp()))
    return FileStorage(spark, mounts={"gs://": f"{tmp_path}/"})


@pytest.mark.parametrize(
    ("pattern", "numbers"),
    [
        ("**", range(6)),
        ("out/*.json", [0, 2, 3]),
        ("o??/*/*", [4]),
        ("*/**.gz", [1]),
        ("no/**", []),
    ],
)
def test_glob_patterns_match_files_on_disk(storage, pattern, numbers):
    all_files = [
        {
            "path": f"gs://bucket/{name}",
            "modified_at": timestamp_at(-age),
            "size_bytes": len(content),
        }
        for age, (name, content) in enumerate(FILES.items())
    ]
    assert_same_rows(
        storage.match(f"gs://bucket/{pattern}"), [all_files[n] for n in numbers]
    )


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_reads_local_files_without_mount(spark, storage, tmp_path, scheme):
    (file,) = collect_rows(
        FileStorage(spark).read(f"{scheme}{tmp_path}/bucket/other/*")
    )
    assert file["payload"] == "{}"


def test_fetch_skips_invalid_and_non_file_paths(spark, storage, tmp_path):
    names = [
        "out/_hidden [1] 100%.json",
        "out/*.json",
        "out",
        "out/new.json/x",
        "x" * 300,
        "a\0b",
    ]
    paths = [f"gs://bucket/{name}" for name in names]
    paths += [
        "gs:///",
        "s3://not a bucket/x",
        f"gs://../{tmp_path.name}/bucket/out/new.json",
    ]
    fetched = storage.fetch(spark.createDataFrame(zip(paths), "path string"))
    assert [(file["path"], file["payload"]) for file in collect_rows(fetched)] == [
        (paths[0], FILES[names[0]].decode())
    ]


def test_ingested_directory_is_searchable(spark, storage, database):
    index = StoredIndex.create(spark, f"{database}.scans", Settings(fields=("body",)))
    objects = frame(
        spark, "scan_objects", [scan_object(A, title="Log"), scan_object(B)]
    )
    for _ in range(2):
        rejects = ingest_files(
            storage, "gs://bucket/out/**", objects, index, f"{database}.rejects"
        )

    pages = {
        (row["uri"], row["page"]): row["body"] for row in collect_rows(index.pages())
    }
    assert pages == {
        (A, 1): "newer engine log",
        (A, 2): "second page",
        (B, 1): "hidden\r\nname",
    }
    assert sorted(
        (row["path"], row["error_message"]) for row in collect_rows(rejects)
    ) == [
        ("gs://bucket/out/.empty.json", "Missing key element"),
        ("gs://bucket/out/deep/cut.zip", "Unreadable file"),
    ]
    (hit,) = collect_rows(search(index, "engines older"))
    assert (hit["title"], hit["fragments"]) == ("Log", ["newer <em>engine</em> log"])
    with pytest.raises(FileNotFoundError):
        ingest_files(
            storage, "gs://bucket/*.pdf", objects, index, f"{database}.rejects"
        )


def test_every_listed_file_is_accepted_or_rejected(spark, tmp_path, database):
    nested_dir = tmp_path.joinpath(*["d" * 200] * 6)
    nested_dir.mkdir(parents=True)
    (nested_dir / "long.json").write_text(make_ocr_payload(A, "far down"))
    (tmp_path / "gone.json").symlink_to(tmp_path / "nowhere")
    index = StoredIndex.create(spark, f"{database}.scans")
    objects = frame(spark, "scan_objects", [scan_object(A)])
    storage = FileStorage(spark)
    pattern = f"{tmp_path}/../{tmp_path.name}/**"
    rejects = ingest_files(
        storage, pattern, objects, index, f"{database}.bad", NO_REFRESH
    )
    assert [row["body"] for row in collect_rows(index.pages())] == ["far down"]
    assert [row["error_message"] for row in collect_rows(rejects)] == [
        "Unreadable file"
    ]


def test_large_flat_directory_is_listed_in_batches(spark, tmp_path):
    for number in range(12_000):
        (tmp_path / f"{number}.json").touch()
    assert FileStorage(spark).match(f"{tmp_path}/*").distinct().count() == 12_000


@pytest.mark.parametrize(
    ("suffix", "codec"), [("gz", gzip), ("bz2", bz2), ("deflate", zlib)]
)
def test_corrupt_member_makes_archive_unreadable(spark, suffix, codec):
    first = codec.compress(b"first half ")
    second = codec.compress(b"second half")
    expected = {
        first + second: "first half second half",
        first + second[:-1]: None,
        first + second[:14] + bytes([second[14] ^ 255]) + second[15:]: None,
        first + b"junk": None,
    }
    files = [{"path": f"x.{suffix}", "content": content} for content in expected]
    decompressed_df = unpack(
        frame(spark, "packed_files", files).selectExpr("*", "content AS given")
    )
    assert {
        row["given"]: row["payload"] for row in collect_rows(decompressed_df)
    } == expected


def test_accepts_large_and_nested_json_but_rejects_extreme_depth(spark):
    def make_nested_payload(depth):
        return (
            make_ocr_payload(A, "deep")[:-1]
            + f', "extra": {"[" * depth}{"]" * depth}}}'
        )

    payloads = {
        "large": make_ocr_payload(A, "x" * 21_000_000),
        "deep": make_nested_payload(1500),
        "abyss": make_nested_payload(10**6),
    }
    files = frame(
        spark, "ocr_files", [{"path": k, "payload": v} for k, v in payloads.items()]
    )
    objects = frame(spark, "scan_objects", [scan_object(A)])
    validation = FileValidation(files, TableStorage(files), objects)
    lengths = validation.records().selectExpr("path", "length(body)").collect()
    assert dict(lengths) == {"large": 21_000_000, "deep": 4}
    reasons = validation.rejects().select("path", "error_message").collect()
    assert dict(reasons) == {"abyss": "Json nested too deeply"}
    assert validation._envelopes.filter("payload IS NOT NULL").count() == 1


def test_metadata_sync_and_late_update_are_order_independent(spark, database):
    objects = frame(spark, "scan_objects", [scan_object(A, filename="a.pdf")])
    late_update = stamp_updates(
        frame(spark, "page_updates", [update(1, A, 1, "text", 5, title="New")])
    )
    steps = [
        lambda target: sync_metadata(objects, target, NO_REFRESH),
        lambda target: target.upsert(late_update),
    ]
    for name, ordered_steps in (("sync_first", steps), ("sync_last", steps[::-1])):
        index = StoredIndex.create(spark, f"{database}.{name}")
        index.load(
            frame(spark, "indexed_pages", [make_page(A, 1, "text", title="Old")])
        )
        for step in ordered_steps:
            step(index)
        assert index.pages().select("filename", "title").collect() == [("a.pdf", "New")]


def test_retried_file_does_not_overwrite_newer_pages(spark, database):
    old_payload = make_ocr_payload(A, "stale", "recovered").replace(A, B, 1)
    payloads = [old_payload, make_ocr_payload(A, "current"), "{"]
    files = [
        {"path": str(n), "modified_at": timestamp_at(n), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    storage = TableStorage(frame(spark, "ocr_files", files))
    objects = frame(spark, "scan_objects", [scan_object(A), scan_object(B)])
    index = StoredIndex.create(spark, f"{database}.scans")

    only_a = objects.filter(objects.uri == A)
    rejects = ingest_files(storage, "*", only_a, index, f"{database}.first", NO_REFRESH)
    retry_rejected(rejects, objects, index, f"{database}.second", NO_REFRESH)
    assert sorted(row["body"] for row in collect_rows(index.pages())) == [
        "current",
        "recovered",
    ]
    assert [
        row["json_payload"] for row in collect_rows(spark.table(f"{database}.second"))
    ] == ["{"]


def test_metadata_sync_is_persisted_and_idempotent(spark, odd, database):
    index = StoredIndex.create(spark, f"{database}.scans")
    index.load(frame(spark, "indexed_pages", odd.pages))
    objects = frame(spark, "scan_objects", odd.objects.values())
    updates = {
        row["id"]: row
        for row in collect_rows(
            sync_metadata(objects, index, NO_REFRESH).drop("changed")
        )
    }
    assert updates
    assert_same_rows(
        index.pages(), [row | updates.get(row["id"], {}) for row in odd.pages]
    )
    assert sync_metadata(objects, index, NO_REFRESH).isEmpty()


def test_extract_keys_handles_json_pointer_edge_cases(spark):
    payload = r"""{"a/b": {"~": [1, {"": "deep"}]}, "0": 1.0, "it's \"odd\"?": [], "01": null}"""
    expected = {
        "/a~1b/~0/1/": "deep",
        "/a~1b/~0/01": None,
        "/a~1b/~0/-": None,
        "/0": "1.0",
        "/01": "null",
        '/it\'s "odd"?': "[]",
        "": payload.replace(": ", ":").replace(", ", ","),
    }
    files = frame(spark, "ocr_files", [{"path": "p", "payload": payload}])
    for pointer, key in expected.items():
        assert extract_keys(files, [pointer]).first().key_text == key


@pytest.mark.parametrize("pointer", ["no/slash", "/bad~2", "/bad~"])
def test_malformed_json_pointer_fails_fast(pointer):
    with pytest.raises(ValueError, match="JSON Pointer"):
        IngestOptions(key_pointer=pointer)


def test_validate_splits_valid_and_invalid_rows_with_custom_key(spark):
    payloads = [' {"id": 7} ', '{"other": 7}', "{"]
    valid_df, invalid_df = validate(
        frame(spark, "ocr_files", [{"payload": p} for p in payloads]), "/id"
    )
    assert [(row["payload"], row["source_key"]) for row in collect_rows(valid_df)] == [
        (payloads[0], "7")
    ]
    assert sorted(row["payload"] for row in collect_rows(invalid_df)) == sorted(
        payloads[1:]
    )
