"""Single-record reference parsers for OCR result files, notifications and metadata."""

import bz2
import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from dataclasses import dataclass
from decimal import Decimal

MISSING = object()
MALFORMED = object()


@dataclass
class RawNumber:
    text: str


def parse_json(payload):
    decoder = json.JSONDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
    )
    try:
        return decoder.raw_decode(payload.lstrip(" \t\r\n"))[0]
    except ValueError:
        return MALFORMED


def resolve_pointer(value, pointer):
    for token in pointer.split("/")[1:]:
        if isinstance(value, list):
            value = {str(index): item for index, item in enumerate(value)}
        value = value.get(token, MISSING) if isinstance(value, dict) else MISSING
    return value


def to_json(value):
    if isinstance(value, RawNumber):
        return value.text
    if isinstance(value, list):
        return f"[{','.join(to_json(item) for item in value)}]"
    if isinstance(value, dict):
        return f"{{{','.join(to_json(key) + ':' + to_json(item) for key, item in value.items())}}}"
    return json.dumps(value, ensure_ascii=False)


def key_text(value):
    return (
        None
        if value is MISSING
        else value if isinstance(value, str) else to_json(value)
    )


def scalar_text(value):
    return (
        "" if value is MISSING or isinstance(value, (list, dict)) else key_text(value)
    )


def whole_number(text):
    text = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return 0
    if not 0.5 < abs(float(text)) < 1e19:
        return 0
    return int(Decimal(text)) if -(2**63) - 1 < Decimal(text) < 2**63 else 0


def page_id(uri, page):
    return str(
        uuid.UUID(bytes=hashlib.md5(f"{uri}-{page}".encode()).digest(), version=3)
    )


def validate_payload(payload):
    """Return the file's ``(key, error_message)``. Exactly one of the two is ``None``."""
    document = parse_json(payload)
    if document is MALFORMED and payload.strip(" \t\r\n"):
        return None, "Invalid Json message"
    key = key_text(resolve_pointer(document, "/inputConfig/gcsSource/uri"))
    return key, "Missing key element" if key is None else None


def _parse_language(entry):
    code = resolve_pointer(entry, "/languageCode")
    confidence = resolve_pointer(entry, "/confidence")
    return {
        "code": code if isinstance(code, str) else None,
        "confidence": (
            float(confidence.text) if isinstance(confidence, RawNumber) else None
        ),
    }


def parse_responses(payload):
    responses = resolve_pointer(parse_json(payload), "/responses")
    responses = list(responses.values()) if isinstance(responses, dict) else responses
    for pos, response in enumerate(responses if isinstance(responses, list) else []):
        uri = scalar_text(resolve_pointer(response, "/context/uri"))
        raw_page = resolve_pointer(response, "/context/pageNumber")
        page = 1 if raw_page is True else whole_number(scalar_text(raw_page))
        languages = resolve_pointer(
            response, "/fullTextAnnotation/pages/0/property/detectedLanguages"
        )
        yield {
            "pos": pos,
            "id": page_id(uri, page),
            "uri": uri,
            "page": page,
            "body": scalar_text(resolve_pointer(response, "/fullTextAnnotation/text")),
            "language": (
                list(map(_parse_language, languages))
                if isinstance(languages, list)
                else None
            ),
        }


def parse_metadata(metadata):
    metadata = dict(metadata or [])
    user_id = metadata.get("user_id")
    raw_tags = metadata.get("tags")
    tags = None if raw_tags is None else raw_tags.split(",")
    while raw_tags and tags and not tags[-1]:
        tags.pop()
    return {
        "user_id": None if user_id is None else whole_number(user_id),
        "filename": metadata.get("filename"),
        "title": metadata.get("title"),
        "tag": tags,
    }


def get_notification_path(payload):
    message = parse_json(payload)
    if message is MALFORMED:
        return None
    return f"gs://{scalar_text(resolve_pointer(message, '/bucket'))}/{scalar_text(resolve_pointer(message, '/name'))}"


def _unzip(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    return b"".join(archive.read(entry) for entry in archive.infolist())


def _members(content, decompressor_factory):
    decompressor = decompressor_factory()
    data = decompressor.decompress(content)
    if not decompressor.eof:
        raise EOFError
    return data + (
        _members(decompressor.unused_data, decompressor_factory)
        if decompressor.unused_data
        else b""
    )


def unpack(path, content):
    """Return ``(codec, text)``, where ``text`` is ``None`` if decompression fails."""
    codec, decompress = {
        "gz": ("gzip", gzip.decompress),
        "bz2": ("bzip2", lambda data: _members(data, bz2.BZ2Decompressor)),
        "deflate": ("deflate", lambda data: _members(data, zlib.decompressobj)),
        "zip": ("zip", _unzip),
    }.get(path.rpartition(".")[2].lower(), ("none", bytes))
    if not content and codec != "none":
        return codec, None
    try:
        return codec, decompress(content).decode(errors="replace")
    except (OSError, EOFError, ValueError, zlib.error, zipfile.BadZipFile):
        return codec, None
