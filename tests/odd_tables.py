"""Small edge-case test tables. All text is synthetic, and much of it is intentionally malformed."""

import bz2
import gzip
import io
import zipfile
import zlib
from datetime import UTC, datetime
from itertools import cycle

from tests.builders import (
    timestamp_at,
    make_envelope,
    make_notification,
    make_page,
    make_response,
    make_ocr_payload,
    scan_object,
    update,
)

LOG = "gs://scans/a/log.pdf"
MEMO = "gs://scans/b/$1 memo%20.pdf"
LATE = "gs://scans/late.pdf"
LONG_WORD = "".join(f"{letter}ka" for letter in "bcdfghjlmnpqrstvwxz" * 3)

BODIES = [
    "The aircraft engine was inspected. Quick inspection of engines; quiet flight.",
    "The aircraft engine was inspected. Quick inspection of engines; quiet flight.",
    "<B>Qui</b>ck <p>report</p> &amp;lt; &eacute;t&#233; &#x1F4CE; &#0; &#xD800; &nosuch; R&D",
    "a < b <!-- hidden <b> --> c <script>x = '</p>';</SCRIPT > d <style> open <!-- open",
    "<p<b>> <b<p>> <!DOCTYPE html> <scripts>kept</scripts> &lt;b&gt; &#1114112; &apos; &#xFEFF;x",
    "İSTANBUL ΟΔΟΣ Straße cafe\u0301 𠮷.𠮷 o'clock 1,250.00 a.1 3:4 e.g. x_y __ ٢٤ ½",
    "",
    " \r\n\f",
    "the of and",
    "go go go go go go go go",
    "engine " * 60 + "filler " * 40 + "engines. " * 90,
    f"{LONG_WORD} {LONG_WORD[:63]}{LONG_WORD[64]}{LONG_WORD[63]}{LONG_WORD[65:]}",
    f"{LONG_WORD[:128]}e{LONG_WORD[128:]} {LONG_WORD[:100]}{LONG_WORD[101:]} {LONG_WORD[:64]}",
    f"{LONG_WORD[:64]}s {LONG_WORD[:25]} {LONG_WORD[:23]} {LONG_WORD[:27]}",
    "gasket gaskets gaskte gaskat basket gasker gas gast gasp gash gask gaskit",
    "AB1234 cd5678 12345 x123",
    "CD5678 ef9a0b1c2",
    "ef9a0b1c2 zz0000 quarterly report remains ready",
    "one two three four five six seven one two three four five six eight",
    "\U0001d41aａ ａ\U0001d41a ands ased thes",
]
LANGUAGES = [
    None,
    [],
    [{"code": "en", "confidence": 0.4}, {"code": "de", "confidence": 0.9}],
    [{"code": "en", "confidence": None}, {"code": "en", "confidence": 1.0}],
    [{"code": None, "confidence": 1.0}, {"code": "EN", "confidence": None}],
    [None, {"code": "fr", "confidence": 0.5}, {"code": "de", "confidence": 0.5}],
    [{"code": "", "confidence": -0.5}],
]
TAGS = [None, [], ["a", "a", " b"], [""], [None, "A"]]
USER_IDS = [
    "007",
    " +42\t",
    "4.7",
    "-4.7",
    "1e3",
    "12.5E-1",
    ".5",
    "5.",
    "",
    "abc",
    "1_000",
    "٢٤",
    "0x10",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "1e999999999999",
    "9007199254740993",
    "4.99999999999999999999999999",
    "0.000000000000000000001e25",
    "1.2.3",
    "+",
]


def _pages():
    page_keys = [
        (LOG, 1),
        (LOG, 2),
        (LOG, 700),
        ("", 0),
        (MEMO, -3),
        ("no-folder", 2**40),
    ]
    page_keys += [(f"gs://scans/{n}/scan.pdf", n % 3) for n in range(len(BODIES))]
    dates = [
        timestamp_at(-1),
        timestamp_at(0),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        timestamp_at(10**8),
    ]
    columns = {
        "created_date": cycle(dates),
        "language": cycle(LANGUAGES),
        "user_id": cycle([7, 7, None, 0, 2**53 + 1]),
        "filename": cycle([None, "scan.pdf", ""]),
        "title": cycle([None, "<i>Engine</i> log", "", "the", "Quick engine report"]),
        "tag": cycle([*TAGS, ["a"]]),
        "mime_type": cycle(["application/pdf", None, None]),
    }
    return [
        make_page(
            uri,
            page_number,
            body,
            **{name: next(values) for name, values in columns.items()},
        )
        for (uri, page_number), body in zip(page_keys, BODIES)
    ]


def _make_payloads():
    uri_template = '{"inputConfig": {"gcsSource": {"uri": %s}}}'
    responses_template = (
        f'{{"inputConfig": {{"gcsSource": {{"uri": "{LOG}"}}}}, "responses": %s}}'
    )
    languages = [
        {"languageCode": "en", "confidence": 1},
        {"languageCode": 5, "confidence": "1"},
        3,
    ]
    page_numbers = [
        "3",
        "4.7",
        " 5 ",
        "iv",
        2.9,
        -1.5,
        True,
        False,
        "true",
        None,
        [1],
        {},
        1e2,
    ]
    texts = [None, 42, True, ["x"], {"a": 1}, "", "null"]
    uri_literals = [
        "null",
        "7",
        "-0",
        "1.50",
        "1E2",
        "true",
        '""',
        '["a\\n", 1.0]',
        '{"z": 1, "é": {}}',
    ]
    return [
        make_ocr_payload(LOG, "rescanned engine log", ""),
        make_ocr_payload(LOG, "same time, later path"),
        make_ocr_payload(LATE, "late quick engine"),
        make_ocr_payload(LOG.upper(), "wrong case"),
        make_ocr_payload(MEMO, "memo") + "\n" + make_ocr_payload(LOG, "second line"),
        make_ocr_payload("gs://scans/9/scan.pdf") + " trailing text",
        make_envelope(
            MEMO,
            [
                make_response(LOG, 1, "other uri", languages),
                {},
                None,
                4,
                make_response(LOG, 3, "", []),
            ],
        ),
        make_envelope(
            MEMO,
            [
                make_response(MEMO, page_number, "numbers")
                for page_number in page_numbers
            ],
        ),
        make_envelope("gs://scans/bare.pdf", [make_response(t, 9, t) for t in texts]),
        responses_template
        % '{"z": {"context": {"uri": "z"}}, "0": {"context": {"pageNumber": 1.50}}}',
        responses_template
        % '[{"context": {"uri": 1.50}, "fullTextAnnotation": {"text": 1e3, "pages": []}}]',
        responses_template
        % '[{"context": {"uri": "first", "uri": "last"}, "metadata": {"title": "no"}}]',
        responses_template % '"none"',
        *(uri_template % literal for literal in uri_literals),
        '{"inputConfig": {"gcsSource": {"uri": "gs://a/b", "a": 1}, "mimeType": null}}',
        '{"inputconfig": {"gcsSource": {"uri": "gs://a/b"}}}',
        *(
            "",
            " \r\n\t",
            "\u00a0",
            "null",
            "[1]",
            "12x",
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
        ),
        *(
            '{"a": 1 /* note */}',
            "\ufeff{}",
            '{"a": "line\nbreak"}',
            '{"a": 01}',
            make_ocr_payload(LOG, "x")[:50],
        ),
    ]


def _make_zip(*parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in zip("za", parts):
            archive.writestr(name, part)
    return buffer.getvalue()


def _make_packed_files():
    data = make_ocr_payload(LOG, "packed café").replace("\\u00e9", "é").encode()
    split_offset = data.index("é".encode()) + 1
    contents = {
        "plain.json": data,
        "two.json.GZ": gzip.compress(data[:split_offset])
        + gzip.compress(data[split_offset:]),
        "two.bz2": bz2.compress(data[:split_offset])
        + bz2.compress(data[split_offset:]),
        "two.zip": _make_zip(data[:split_offset], data[split_offset:]),
        "_one.deflate": zlib.compress(make_ocr_payload(MEMO, "deflated").encode()),
        "latin.json": make_ocr_payload(LATE, "caf?")
        .encode()
        .replace(b"?", b"\xe9\xf0\x9f \xed\xa0\x80"),
        "mark.gz": gzip.compress("\ufeff{}\r\n".encode()),
        "empty.json": b"",
        "empty.gz": b"",
        "cut.gz": gzip.compress(data)[:-9],
        "cut.bz2": bz2.compress(data)[:-9],
        "cut.deflate": zlib.compress(data)[:-9],
        "cut.zip": _make_zip(data)[:-30],
        "not.gz": data,
    }
    return [
        {
            "path": f"gs://cold/{name}",
            "modified_at": timestamp_at(i),
            "content": content,
        }
        for i, (name, content) in enumerate(contents.items())
    ]


def _make_notifications(files):
    valid = [
        make_notification(n, file["path"], 200 - 7 * n)
        for n, file in enumerate(files)
        if n % 5 != 4
    ]
    payloads = [
        "",
        "ping",
        "{}",
        "[]",
        '{"bucket": null, "name": 1.50}',
        '{"bucket": {}, "name": true}',
    ]
    payloads += [
        '{"bucket": "x", "bucket": "ocr-a.example", "name": "*"}',
        '{"bucket": "ocr',
    ]
    malformed = [
        {"message_id": -n, "published_at": timestamp_at(n), "payload": p}
        for n, p in enumerate(payloads, 1)
    ]
    return [
        *valid,
        *malformed,
        valid[0],
        malformed[0],
        valid[-1],
        make_notification(900, files[1]["path"], -500),
    ]


def _make_updates():
    duplicate = update(
        5, LOG, 1, "quick engine again", 30, tag=[], language=LANGUAGES[3]
    )
    updates = [
        duplicate,
        duplicate,
        update(
            9,
            LOG,
            1,
            "late engine, with a title",
            -90,
            title="Late",
            user_id=7,
            tag=["a"],
        ),
        update(4, LOG, 1, "tie on time", 30, filename="", language=LANGUAGES[3]),
        update(6, LOG, 2, BODIES[1], 40),
        update(7, LOG, 700, "", 40, title=""),
        update(8, "new", 1, "", 5),
        update(3, "new", 1, "", 6, tag=[None]),
        update(2, "new", 1, "", 7, tag=[None]),
    ]
    titles = cycle([None] * 9 + ["Sheet"] + [None] * 14 + ["Test"])
    return updates + [
        update(100 + n, "", 0, f"sheet {n // 7}", n // 3, title=next(titles))
        for n in range(60)
    ]


def _make_requests():
    texts = [
        *(
            None,
            "",
            "the",
            "?",
            "ENGINES",
            "engine",
            "quick engine quick",
            "<b>qui</b>ck",
            "ands",
        ),
        *(
            "gaskt",
            "enigne insepction",
            "gaskt and gaskt gaskz gaskz gaska gaska gaska",
            "aircraft enigne was",
            "gasx",
            "İstanbul",
        ),
        *(
            LONG_WORD,
            LONG_WORD[:90] + "e" + LONG_WORD[92:],
            LONG_WORD[:24] + "e",
            LONG_WORD[:24],
        ),
    ]
    prefixes = [
        None,
        "",
        " ",
        "q",
        "Q",
        "quick ",
        "quick  ",
        "go go",
        "g",
        "1,",
        "%",
        "\U0001d41a",
    ]
    prefixes += ["one two three four fi", "one two three four five ", LONG_WORD[:70]]
    queries = [(kind, text) for kind in ("match", "suggest") for text in texts]
    queries += [("autocomplete", prefix) for prefix in prefixes] + [("Match", "engine")]
    return [
        {
            "request_id": n,
            "requested_at": timestamp_at(n),
            "user_id": user_id,
            "kind": kind,
            "text": text,
        }
        for n, (user_id, (kind, text)) in enumerate(
            (u, q) for u in (7, None, 0) for q in queries
        )
    ]


def _make_searches():
    texts = [
        "engine",
        "quick engines",
        "the",
        "",
        "go go",
        "go " * 7,
        "gaskt",
        "enigne of flihgt",
    ]
    texts += [
        "one two three four five six seven",
        "two three four five",
        LONG_WORD,
        "report",
    ]
    conditions = [
        *(
            {"user_id": 7},
            {"user_id": 2**53},
            {"uri": ""},
            {"filename": ""},
            {"tag": "a"},
        ),
        *(
            {"tag": ""},
            {"page_from": 2},
            {"page_to": 0},
            {"page_from": 5, "page_to": 2},
        ),
        *(
            {"created_from": timestamp_at(0)},
            {"created_to": timestamp_at(0)},
            {"created_to": timestamp_at(1), "page_from": 1},
        ),
        *({"language_code": "en"}, {"language_code": "en", "min_confidence": 0.8}),
        *({"min_confidence": 0.5}, {"min_confidence": -1.0}, {"min_confidence": 7.0}),
    ]
    rows = [{"text": text} for text in texts] + conditions
    rows += [condition | {"text": "engine quick sheet"} for condition in conditions]
    rows += [
        {"prefix": prefix} for prefix in ("", "q", "Q", "engine ", "q.*", "one two t")
    ]
    return [row | {"search_id": search_id} for search_id, row in enumerate(rows)]


def build_tables():
    path_prefixes = cycle(
        [
            "ocr-a.example/2024-07-01/_",
            "ocr-b.example/x/[1] ",
            "ocr-a.example/2024-07-01/r/",
        ]
    )
    files = [
        {
            "path": f"gs://{prefix}{n:02d}.json",
            "modified_at": timestamp_at(n // 2),
            "payload": payload,
        }
        for n, (prefix, payload) in enumerate(zip(path_prefixes, _make_payloads()))
    ]
    tags = cycle(["a, b,,c,,", "", ",,", ",a", None])
    objects = [
        scan_object(LOG, user_id="7", title="Engine log", tags="engine,annual"),
        scan_object(MEMO, filename="", Title="ignored", title=None),
        scan_object(LATE, minutes=10**4),
        {"uri": "gs://scans/bare.pdf", "created_at": timestamp_at(0), "metadata": None},
        *(
            scan_object(f"gs://scans/{n}/scan.pdf", user_id=user_id, tags=next(tags))
            for n, user_id in enumerate(USER_IDS)
        ),
    ]
    return {
        "ocr_files": files,
        "packed_files": _make_packed_files(),
        "scan_objects": objects,
        "notifications": _make_notifications(files),
        "indexed_pages": _pages(),
        "page_updates": _make_updates(),
        "search_requests": _make_requests(),
        "saved_searches": _make_searches(),
    }
