"""Reference ingest and upsert jobs; each public method mirrors the corresponding job."""

import re
from collections import Counter
from datetime import UTC, datetime

from tests.brute_force import files
from tests.brute_force.archive import Archive, group_by, select_fields

FIXED_TIME = datetime(2024, 8, 1, tzinfo=UTC)
PAGE_COLUMNS = "id uri page body created_date language user_id filename title tag mime_type".split()


def upsert(existing_pages, records):
    pages = {page["id"]: dict(page) for page in existing_pages}
    for record in records:
        page = pages.setdefault(record["id"], dict.fromkeys(PAGE_COLUMNS))
        page.update(
            {
                name: record[name]
                for name in PAGE_COLUMNS
                if record.get(name) is not None
            }
        )
    return list(pages.values())


class IngestJobs(Archive):
    def _error(self, payload):
        key, error = files.validate_payload(payload)
        return error or (None if key in self.objects else "Metadata not found")

    def _records(self, file):
        if self._error(file["payload"]):
            return []
        metadata = self.objects[files.validate_payload(file["payload"])[0]]["metadata"]
        base_fields = {
            "path": file["path"],
            "created_date": FIXED_TIME,
            "mime_type": None,
        }
        shared_fields = base_fields | files.parse_metadata(metadata)
        return [
            response | shared_fields
            for response in files.parse_responses(file["payload"])
        ]

    def _ingest(self, input_files, existing_pages=()):
        sorted_files = sorted(
            input_files, key=lambda file: (file["modified_at"], file["path"])
        )
        return upsert(
            existing_pages,
            [record for file in sorted_files for record in self._records(file)],
        )

    def _valid(self):
        keyed_files = [
            file | {"source_key": files.validate_payload(file["payload"])[0]}
            for file in self.files
        ]
        return [file for file in keyed_files if file["source_key"] is not None]

    def _deliveries(self):
        files_by_path = {file["path"]: file for file in self.files}
        for message in self.messages:
            path = files.get_notification_path(message["payload"])
            file = files_by_path.get(path)
            error = "File not found" if path else "Invalid notification"
            yield message, path, file, self._error(file["payload"]) if file else error

    def _announced(self):
        return [
            f | {"modified_at": m["published_at"]}
            for m, _, f, _ in self._deliveries()
            if f
        ]

    def _ordered_updates(self):
        deduplicated = {update["update_id"]: update for update in self.updates}.values()
        sorted_updates = sorted(
            deduplicated,
            key=lambda update: (update["created_date"], update["update_id"]),
        )
        return [
            update | {"id": files.page_id(update["uri"], update["page"])}
            for update in sorted_updates
        ]

    def ingest_batch(self):
        return self._ingest(self.files)

    def ingest_into_index(self):
        return self._ingest(self.files, self.pages)

    def ingest_compressed(self):
        decompressed = [
            f | {"payload": files.unpack(f["path"], f["content"])[1]}
            for f in self.packed
        ]
        return self._ingest(
            [file for file in decompressed if file["payload"] is not None]
        )

    def ingest_stream(self):
        return self._ingest(self._announced())

    def ingest_stream_restart(self):
        return self._ingest(self._announced(), self.pages)

    def backfill_beside_stream(self):
        return self._ingest(self._announced() + self.files)

    def ingest_batch_rejects(self):
        for file in self.files:
            if error := self._error(file["payload"]):
                yield {
                    "path": file["path"],
                    "json_payload": file["payload"],
                    "error_message": error,
                    "error_detail": bool if error.startswith("Invalid") else None,
                }

    def ingest_stream_rejects(self):
        for message, path, file, error in self._deliveries():
            if error:
                yield {
                    "message_id": message["message_id"],
                    "path": path,
                    "json_payload": (file or message)["payload"],
                    "error_message": error,
                    "error_detail": bool if error.startswith("Invalid") else None,
                }

    def stream_ingest_counts(self):
        def get_hour_and_outcome(delivery):
            hour = delivery[0]["published_at"].replace(
                minute=0, second=0, microsecond=0
            )
            return hour, delivery[3] or "Accepted"

        for (hour, outcome), deliveries in group_by(
            self._deliveries(), get_hour_and_outcome
        ).items():
            files_by_message = {
                message["message_id"]: file for message, _, file, _ in deliveries
            }
            yield {
                "hour_start": hour,
                "outcome": outcome,
                "n_deliveries": len(deliveries),
                "n_messages": len(files_by_message),
                "n_records": sum(
                    len(self._records(file))
                    for file in files_by_message.values()
                    if file
                ),
            }

    def trace_messages(self):
        lengths = [len(message["payload"]) for message in self.messages]
        timestamps = [message["published_at"] for message in self.messages]
        yield {
            "n_received": len(lengths),
            "n_passed": len(lengths),
            "n_empty": lengths.count(0),
            "total_chars": sum(lengths),
            "max_chars": max(lengths, default=None),
            "first_published": min(timestamps, default=None),
            "last_published": max(timestamps, default=None),
        }

    def retry_rejects(self):
        for file in self.files:
            error = self._error(file["payload"])
            key = files.validate_payload(file["payload"])[0]
            if error or self.objects[key]["created_at"] > file["modified_at"]:
                yield {
                    "path": file["path"],
                    "first_error": error or "Metadata not found",
                    "retry_error": error,
                    "n_records": len(self._records(file)),
                }

    def match_files(self):
        regex_by_glob = {
            "gs://ocr-a.example/**": r"gs://ocr-a\.example/.*",
            "gs://ocr-a.example/2024-07-0?/*.json": (
                r"gs://ocr-a\.example/2024-07-0[^/]/[^/]*\.json"
            ),
            "gs://ocr-b.example/**.json": r"gs://ocr-b\.example/.*\.json",
        }
        return [
            select_fields(f, "path modified_at")
            | {"pattern": glob, "size_bytes": len(f["payload"].encode())}
            for glob, regex in regex_by_glob.items()
            for f in self.files
            if re.fullmatch(regex, f["path"], re.DOTALL)
        ]

    def read_compressed_files(self):
        for file in self.packed:
            compression, payload = files.unpack(file["path"], file["content"])
            error = "Unreadable file" if payload is None else None
            yield dict(
                path=file["path"],
                compression=compression,
                payload=payload,
                error_message=error,
            )

    def parse_notifications(self):
        for message, path, _, error in self._deliveries():
            outcome = {"path": path, "error_message": None if path else error}
            yield select_fields(message, "message_id published_at") | outcome

    def fetch_files(self):
        for path, deliveries in group_by(
            self._deliveries(), lambda delivery: delivery[1]
        ).items():
            file = deliveries[0][2]
            if path:
                yield {
                    "path": path,
                    "n_messages": len(
                        {delivery[0]["message_id"] for delivery in deliveries}
                    ),
                    "found": file is not None,
                    "payload": file and file["payload"],
                    "size_bytes": file and len(file["payload"].encode()),
                }

    def unannounced_files(self):
        notified_paths = {path for _, path, _, _ in self._deliveries()}
        return [
            select_fields(file, "path modified_at")
            | {
                "error_message": self._error(file["payload"]),
                "n_records": len(self._records(file)),
            }
            for file in self.files
            if file["path"] not in notified_paths
        ]

    def validate_envelopes(self):
        for file in self.files:
            key, error = files.validate_payload(file["payload"])
            yield {"path": file["path"], "source_key": key, "error_message": error}

    def extract_keys(self):
        pointers = (
            "/inputConfig/gcsSource/uri",
            "/inputConfig/gcsSource",
            "/inputConfig/mimeType",
            "/responses/0/context/pageNumber",
        )
        for file in self.files:
            document = files.parse_json(file["payload"])
            for pointer in () if document is files.MALFORMED else pointers:
                text = files.key_text(files.resolve_pointer(document, pointer))
                yield dict(
                    path=file["path"],
                    pointer=pointer,
                    found=text is not None,
                    key_text=text,
                )

    def lookup_metadata(self):
        for file in self._valid():
            key = file["source_key"]
            bucket, _, name = key.removeprefix("gs://").partition("/")
            is_gcs_uri = key.startswith("gs://") and bucket and name
            entries = self.objects.get(key, {}).get("metadata")
            yield select_fields(file, "path source_key") | {
                "bucket": bucket if is_gcs_uri else None,
                "object_name": name if is_gcs_uri else None,
                "found": key in self.objects,
                "metadata": entries
                and [{"name": n, "value": v} for n, v in sorted(entries)],
            }

    def missing_objects(self):
        for key, referencing_files in group_by(
            self._valid(), lambda file: file["source_key"]
        ).items():
            if key not in self.objects:
                yield {
                    "source_key": key,
                    "n_files": len(referencing_files),
                    "first_path": min(file["path"] for file in referencing_files),
                    "last_modified": max(
                        file["modified_at"] for file in referencing_files
                    ),
                }

    def _responses(self, columns):
        return [
            select_fields(response | {"path": file["path"]}, columns)
            for file in self._valid()
            for response in files.parse_responses(file["payload"])
        ]

    def split_responses(self):
        return self._responses("path pos id uri page body")

    def extract_languages(self):
        return self._responses("path pos language")

    def project_metadata(self):
        return [
            {"uri": uri} | files.parse_metadata(o["metadata"])
            for uri, o in self.objects.items()
        ]

    def build_page_docs(self):
        return [record for file in self.files for record in self._records(file)]

    def assign_page_ids(self):
        return [
            select_fields(update, "update_id uri page id")
            for update in self._ordered_updates()
        ]

    def merge_pages(self):
        return upsert(self.pages, self._ordered_updates())

    def upsert_outcomes(self):
        current_pages = dict(self.page_by_id)
        for update in self._ordered_updates():
            existing = current_pages.get(update["id"], {})
            changed_fields = [
                name
                for name in ("body", "filename", "language", "tag", "title", "user_id")
                if update[name] is not None and update[name] != existing.get(name)
            ]
            outcome = (
                ("updated" if changed_fields else "unchanged")
                if existing
                else "created"
            )
            (current_pages[update["id"]],) = upsert(
                [existing] if existing else [], [update]
            )
            yield select_fields(update, "update_id id") | {
                "outcome": outcome,
                "changed": changed_fields,
            }

    def refresh_metadata(self):
        for page in self.pages:
            metadata = files.parse_metadata(
                self.objects.get(page["uri"], {}).get("metadata")
            )
            changes = {
                name: v
                for name, v in metadata.items()
                if v is not None and v != page[name]
            }
            if changes:
                yield select_fields(page | changes, "id user_id filename title tag") | {
                    "changed": sorted(changes)
                }

    def rescan_damage(self):
        incoming = {page["id"]: page for page in self.ingest_batch()}
        documents = group_by(incoming.values(), lambda page: page["uri"])
        for page in self.pages:
            page_numbers = [new_page["page"] for new_page in documents[page["uri"]]]
            if page["id"] in incoming:
                problem = (
                    page["body"] and not incoming[page["id"]]["body"] and "blanked"
                )
            else:
                problem = (
                    page_numbers and page["page"] > max(page_numbers) and "left behind"
                )
            if problem:
                yield select_fields(page, "id uri page") | dict(
                    problem=problem, stored_chars=len(page["body"])
                )

    def reconcile_index(self):
        n_pages = Counter(page["uri"] for page in self.pages)
        n_files = Counter(file["source_key"] for file in self._valid())
        for uri in set(n_pages) ^ set(self.objects):
            pending_status = "awaiting ingest" if n_files[uri] else "awaiting ocr"
            status = "object gone" if n_pages[uri] else pending_status
            yield {
                "uri": uri,
                "status": status,
                "n_pages": n_pages[uri],
                "n_files": n_files[uri],
            }
