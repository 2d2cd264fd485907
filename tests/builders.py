"""Helpers for building synthetic test rows and writing them to a Parquet data folder."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pagesift.sources.tables import SCHEMAS
from tests.brute_force.files import page_id


def timestamp_at(minutes):
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_page(uri, number, body, **fields):
    row = {"id": page_id(uri, number), "uri": uri, "page": number, "body": body}
    return (
        dict.fromkeys(SCHEMAS["indexed_pages"].names)
        | row
        | {"created_date": timestamp_at(0)}
        | fields
    )


def update(update_id, uri, number, body, minutes, **fields):
    row = {"update_id": update_id, "uri": uri, "page": number, "body": body}
    return row | {"created_date": timestamp_at(minutes)} | fields


def make_response(uri, number, body, languages=None):
    annotation = {"text": body}
    if languages is not None:
        annotation["pages"] = [{"property": {"detectedLanguages": languages}}]
    return {
        "context": {"uri": uri, "pageNumber": number},
        "fullTextAnnotation": annotation,
    }


def make_envelope(uri, responses):
    return json.dumps(
        {"inputConfig": {"gcsSource": {"uri": uri}}, "responses": responses}
    )


def make_ocr_payload(uri, *bodies):
    """Build the JSON for an OCR result file with one page per body."""
    return make_envelope(
        uri, [make_response(uri, number, body) for number, body in enumerate(bodies, 1)]
    )


def scan_object(uri, minutes=-1, **metadata):
    return {
        "uri": uri,
        "created_at": timestamp_at(minutes),
        "metadata": list(metadata.items()),
    }


def make_notification(message_id, path, minutes):
    bucket, _, name = path.removeprefix("gs://").partition("/")
    payload = json.dumps({"bucket": bucket, "name": name})
    return {
        "message_id": message_id,
        "published_at": timestamp_at(minutes),
        "payload": payload,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def frame(spark, table_name, rows):
    """Create a DataFrame with the schema of ``table_name``; missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder, **tables):
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)
