"""Command-line interface. See ``python -m pagesift --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pagesift.index.settings import DEFAULT_SETTINGS, TEXT_FIELDS, Settings
from pagesift.index.stored import StoredIndex
from pagesift.operators.autocomplete import autocomplete
from pagesift.operators.envelopes import SOURCE_POINTER
from pagesift.operators.ingest import IngestOptions, ingest_files
from pagesift.operators.ranking import TOP_HITS
from pagesift.operators.search import search
from pagesift.operators.suggest import search_and_suggest
from pagesift.plans.catalog import discover_jobs
from pagesift.session import build_session
from pagesift.sources.notifications import read_notifications
from pagesift.sources.storage import FileStorage
from pagesift.streaming.batches import Progress
from pagesift.streaming.ingest import ingest_notifications

_SEARCH_FUNCTIONS = {
    "search": search,
    "suggest": search_and_suggest,
    "autocomplete": autocomplete,
}
# A persistent catalog is required to keep an index between commands.
_PERSISTENT_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("pagesift").setLevel(logging.INFO)
    if spark is None:
        catalog_config = _PERSISTENT_CATALOG_CONFIG if "index" in args else {}
        spark = build_session(settings=catalog_config | dict(args.conf))

    result = args.run(spark, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=100)


def _create_index(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings(
        stem=not args.no_stemming,
        max_phrase_words=args.max_phrase_words,
        unicode_words=args.unicode_words,
        fields=tuple(args.fields),
    )
    StoredIndex.create(spark, args.index, settings)


def _drop_index(spark: SparkSession, args: argparse.Namespace) -> None:
    StoredIndex.drop(spark, args.index)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    StoredIndex(spark, args.index).refresh()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    StoredIndex(spark, args.index).compact()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    rejects = ingest_files(
        FileStorage(spark, dict(args.mount)),
        args.pattern,
        spark.read.parquet(args.objects),
        StoredIndex(spark, args.index),
        args.rejects,
        IngestOptions(args.key_pointer, refresh=not args.no_refresh),
    )
    print(f"{rejects.count()} files were rejected")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_notifications(
        read_notifications(spark, args.messages, args.format),
        FileStorage(spark, dict(args.mount)),
        lambda: spark.read.parquet(args.objects),
        StoredIndex(spark, args.index),
        args.rejects,
        Progress(args.checkpoint, until_caught_up=args.until_caught_up),
        IngestOptions(args.key_pointer, refresh=not args.no_refresh),
    ).awaitTermination()


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    requests = spark.read.parquet(args.requests) if args.text is None else args.text
    results = _SEARCH_FUNCTIONS[args.command](
        StoredIndex(spark, args.index), requests, size=args.size
    )
    sort_cols = [
        name for name in ("request_id", "section", "rank") if name in results.columns
    ]
    return results.orderBy(*sort_cols)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pagesift", description="Index and search scanned documents."
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_index_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("index", help="NAME or DATABASE.NAME")
        subparser.set_defaults(run=handler)
        return subparser

    create_parser = add_index_command(
        "create-index", "create an empty index", _create_index
    )
    create_parser.add_argument(
        "--fields", nargs="+", choices=TEXT_FIELDS, default=TEXT_FIELDS
    )
    create_parser.add_argument(
        "--max-phrase-words", type=int, default=DEFAULT_SETTINGS.max_phrase_words
    )
    create_parser.add_argument("--no-stemming", action="store_true")
    create_parser.add_argument("--unicode-words", action="store_true")
    add_index_command(
        "drop-index", "drop an index with everything stored for it", _drop_index
    )
    add_index_command("refresh", "make written pages searchable", _refresh)
    add_index_command("compact", "fold all writes into one segment", _compact)

    ingest_parser = add_index_command(
        "ingest", "ingest the result files that fit a pattern", _ingest
    )
    ingest_parser.add_argument("pattern", help="a path that may hold *, ** and ?")
    stream_parser = add_index_command(
        "stream", "ingest result files as they are announced", _stream
    )
    stream_parser.add_argument(
        "messages", help="the folder in which notification files land"
    )
    stream_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="where to keep the stream's progress"
    )
    stream_parser.add_argument("--until-caught-up", action="store_true")
    for subparser in (ingest_parser, stream_parser):
        subparser.add_argument(
            "--objects", required=True, help="Parquet data: uri, metadata"
        )
        subparser.add_argument(
            "--rejects", required=True, help="the table for refused input"
        )
        subparser.add_argument(
            "--mount",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="FROM=TO",
        )
        subparser.add_argument("--key-pointer", default=SOURCE_POINTER)
        subparser.add_argument("--no-refresh", action="store_true")

    search_parsers = [
        add_index_command(
            "search", "ranked pages with highlights and thumbnails", _search
        ),
        add_index_command("suggest", "the same, with spelling suggestions", _search),
        add_index_command(
            "autocomplete", "pages and completions for a prefix", _search
        ),
    ]
    for subparser in search_parsers:
        query_group = subparser.add_mutually_exclusive_group(required=True)
        query_group.add_argument("--text")
        query_group.add_argument("--requests", help="Parquet data: request_id, text")
        subparser.add_argument("--size", type=int, default=TOP_HITS)

    jobs = discover_jobs()
    job_parser = subparsers.add_parser(
        "run",
        help="run a ready-made job over a data folder",
        epilog="\n".join(f"{name}: {job_fn.__doc__}" for name, job_fn in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument("job", choices=jobs, metavar="job")
    job_parser.add_argument("folder")
    job_parser.set_defaults(run=lambda spark, args: jobs[args.job](spark, args.folder))
    for subparser in (*search_parsers, job_parser):
        subparser.add_argument(
            "--output", help="a new folder for all rows; otherwise a few are shown"
        )
    return parser
