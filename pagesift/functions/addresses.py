"""Identifiers and URLs derived from a scanned document's URI."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    md5,
    overlay,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

_OBJECT_URI = r"(?s)^gs://([^/]+)/(.+)\z"
_UUID_GROUPS = "^(.{8})(.{4}).(.{3})(.{4})"


def page_id(uri: Column, page: Column) -> Column:
    """Return the version 3 UUID of ``<uri>-<page>``, so rescans map to the same record."""
    digest = md5(concat(uri, lit("-"), page.cast("string")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return regexp_replace(overlay(digest, variant, 17), _UUID_GROUPS, "$1-$2-3$3-$4-")


def extract_bucket(uri: Column) -> Column:
    """Return the bucket of ``gs://<bucket>/<name>``, or null if the URI doesn't match."""
    return when(uri.rlike(_OBJECT_URI), regexp_extract(uri, _OBJECT_URI, 1))


def extract_object_name(uri: Column) -> Column:
    """Return the object name of ``gs://<bucket>/<name>``, or null if the URI doesn't match."""
    return when(uri.rlike(_OBJECT_URI), regexp_extract(uri, _OBJECT_URI, 2))


@dataclass(frozen=True)
class Thumbnails:
    """Storage layout of page thumbnails: ``<root><file name>/<size>/<page>.png``."""

    root: str = "gs://thumbs.example/"
    sizes: tuple[int, ...] = (100, 300, 600)

    def urls(self, uri: Column, page: Column) -> Column:
        """Return one URL per size. The root replaces the URI's directory, if it has one."""
        rebased_uri = concat(lit(self.root), substring_index(uri, "/", -1))
        base_uri = when(uri.contains("/"), rebased_uri).otherwise(uri)
        image_name = concat(page.cast("string"), lit(".png"))
        return array(
            *(concat(base_uri, lit(f"/{size}/"), image_name) for size in self.sizes)
        )


DEFAULT_THUMBNAILS = Thumbnails()
