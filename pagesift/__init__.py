"""Index and search scanned documents with Apache Spark."""

import sys

from pyspark import cloudpickle

from pagesift.functions.addresses import Thumbnails
from pagesift.index.base import Index
from pagesift.index.scan import ScanIndex
from pagesift.index.settings import Settings
from pagesift.index.stored import IndexExistsError, IndexNotFoundError, StoredIndex
from pagesift.operators.autocomplete import autocomplete
from pagesift.operators.ingest import IngestOptions, ingest_files
from pagesift.operators.search import search
from pagesift.operators.suggest import search_and_suggest
from pagesift.session import build_session
from pagesift.sources.storage import FileStorage, TableStorage

__all__ = [
    "FileStorage",
    "Index",
    "IndexExistsError",
    "IndexNotFoundError",
    "IngestOptions",
    "ScanIndex",
    "Settings",
    "StoredIndex",
    "TableStorage",
    "Thumbnails",
    "autocomplete",
    "build_session",
    "ingest_files",
    "search",
    "search_and_suggest",
]

# Pickle the few Python helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
