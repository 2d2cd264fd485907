"""In-memory copies of a data directory's tables, plus helpers for working with lists of rows."""

from collections import defaultdict

import pyarrow.parquet as pq


class Archive:
    def __init__(self, folder):
        def read_rows(table_name):
            return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()

        self.folder = str(folder)
        self.files = read_rows("ocr_files")
        self.packed = read_rows("packed_files")
        self.objects = {row["uri"]: row for row in read_rows("scan_objects")}
        self.messages = read_rows("notifications")
        self.pages = read_rows("indexed_pages")
        self.updates = read_rows("page_updates")
        self.requests = read_rows("search_requests")
        self.searches = read_rows("saved_searches")
        self.page_by_id = {page["id"]: page for page in self.pages}

    def requests_of(self, kind):
        return [request for request in self.requests if request["kind"] == kind]


def select_fields(row, field_names):
    return {name: row[name] for name in field_names.split()}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def rank_items(items, key, limit):
    """Return ``(rank, item)`` pairs for the first ``limit`` items sorted by ``key``."""
    return list(enumerate(sorted(items, key=key)[:limit], 1))


def rank_by_count(counts, limit=10):
    return rank_items(counts.items(), lambda item: (-item[1], item[0]), limit)


def find_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
