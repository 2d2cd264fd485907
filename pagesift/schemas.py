"""Schemas for input and stored records, and error messages for rejected records."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
TEXT_ARRAY = ArrayType(TEXT)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LANGUAGES_TYPE = ArrayType(build_schema(code=TEXT, confidence=DOUBLE))

PAGE_SCHEMA = build_schema(
    id=TEXT,
    uri=TEXT,
    page=LONG,
    body=TEXT,
    created_date=TIMESTAMP,
    language=LANGUAGES_TYPE,
    user_id=LONG,
    filename=TEXT,
    title=TEXT,
    tag=TEXT_ARRAY,
    mime_type=TEXT,
)
PAGE_COLUMNS = tuple(PAGE_SCHEMA.fieldNames())
METADATA_COLUMNS = ("user_id", "filename", "title", "tag")

PAGE_UPDATE_SCHEMA = build_schema(
    update_id=LONG,
    uri=TEXT,
    page=LONG,
    body=TEXT,
    created_date=TIMESTAMP,
    language=LANGUAGES_TYPE,
    user_id=LONG,
    filename=TEXT,
    title=TEXT,
    tag=TEXT_ARRAY,
)

TEXT_FILE_SCHEMA = build_schema(path=TEXT, modified_at=TIMESTAMP, payload=TEXT)
COMPRESSED_FILE_SCHEMA = build_schema(
    path=TEXT, modified_at=TIMESTAMP, content=BinaryType()
)
SCAN_OBJECT_SCHEMA = build_schema(
    uri=TEXT, created_at=TIMESTAMP, metadata=MapType(TEXT, TEXT)
)
NOTIFICATION_SCHEMA = build_schema(
    message_id=LONG, published_at=TIMESTAMP, event_type=TEXT, payload=TEXT
)
SEARCH_REQUEST_SCHEMA = build_schema(
    request_id=LONG, requested_at=TIMESTAMP, user_id=LONG, kind=TEXT, text=TEXT
)

SAVED_SEARCH_SCHEMA = build_schema(
    search_id=LONG,
    text=TEXT,
    prefix=TEXT,
    user_id=LONG,
    uri=TEXT,
    filename=TEXT,
    tag=TEXT,
    page_from=LONG,
    page_to=LONG,
    created_from=TIMESTAMP,
    created_to=TIMESTAMP,
    language_code=TEXT,
    min_confidence=DOUBLE,
)

# ``version`` is the file or message timestamp. It preserves write order when a file is retried.
REJECT_SCHEMA = build_schema(
    message_id=LONG,
    path=TEXT,
    version=TIMESTAMP,
    json_payload=TEXT,
    error_message=TEXT,
    error_detail=TEXT,
)

INVALID_NOTIFICATION = "Invalid notification"
FILE_NOT_FOUND = "File not found"
UNREADABLE_FILE = "Unreadable file"
INVALID_JSON = "Invalid Json message"
JSON_TOO_DEEP = "Json nested too deeply"
MISSING_KEY = "Missing key element"
METADATA_NOT_FOUND = "Metadata not found"
