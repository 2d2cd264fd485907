"""Answer a mixed stream of search, suggestion and autocomplete requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from pagesift.index.base import Index
from pagesift.operators.autocomplete import autocomplete
from pagesift.operators.search import rank_pages
from pagesift.operators.suggest import suggest
from pagesift.operators.top_k import collect_in_rank_order
from pagesift.operators.word_models import UnigramModel
from pagesift.schemas import LONG, TEXT_ARRAY, build_schema
from pagesift.session import run_concurrently
from pagesift.sources.batch_table import BatchTable
from pagesift.streaming.batches import Progress, for_each_batch

_ANSWER_SCHEMA = build_schema(
    request_id=LONG, total_hits=LONG, ids=TEXT_ARRAY, proposals=TEXT_ARRAY
)


def answer_mixed_requests(
    index: Index, model: UnigramModel, requests: DataFrame
) -> DataFrame:
    """Return one ``request_id, total_hits, ids, proposals`` row per request of any ``kind``.

    ``proposals`` holds corrections for "suggest" and completions for "autocomplete". Requests of
    an unknown kind get an empty result.
    """
    kind = col("kind")
    results = run_concurrently(
        index.spark,
        lambda: rank_pages(index, requests.filter(kind.isin("match", "suggest"))),
        lambda: suggest(model, requests.filter(kind == "suggest")),
        lambda: autocomplete(index, requests.filter(kind == "autocomplete")),
    )
    combined = requests.select("request_id")
    for result in results:
        combined = combined.unionByName(
            result.withColumnRenamed("phrase", "term"), allowMissingColumns=True
        )
    return combined.groupBy("request_id").agg(
        coalesce(F.max("total_hits"), lit(0)).alias("total_hits"),
        array_compact(collect_in_rank_order("id")).alias("ids"),
        array_compact(collect_in_rank_order("term")).alias("proposals"),
    )


def answer_requests(
    requests: DataFrame, index: Index, answers_table: str, progress: Progress
) -> StreamingQuery:
    """Write each request's ``answer_mixed_requests`` result to a table exactly once."""
    answers = BatchTable(index.spark, answers_table).ensure(_ANSWER_SCHEMA)
    model = UnigramModel.of(index)
    return for_each_batch(
        requests,
        progress,
        lambda batch_df, batch: answers.add(
            batch, answer_mixed_requests(index, model, batch_df)
        ),
    )
