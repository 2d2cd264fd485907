"""Request deduplication. Popular requests repeat, so each distinct query is evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, md5, struct, to_json, unhex

from pagesift.operators.joins import SizedLookup
from pagesift.scratch import materialize

# A single query string, or a DataFrame with a unique ``request_id`` and a ``text`` column.
Requests = DataFrame | str

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_requests_df(spark: SparkSession, requests: Requests) -> DataFrame:
    """Return the requests as a DataFrame; a single string gets ``request_id`` 0."""
    if isinstance(requests, str):
        single_row = spark.range(1, numPartitions=1).toDF("request_id")
        return single_row.withColumn("text", lit(requests))
    return requests


def digest(value: Column) -> Column:
    """Hash a struct or an array into a 16-byte key."""
    return unhex(md5(to_json(value, _LOSSLESS_JSON_OPTIONS)))


class DistinctQueries:
    """Requests deduplicated on ``query_columns``, each identified by a short hash key, ``query``."""

    def __init__(
        self, spark: SparkSession, requests: Requests, **query_columns: Column
    ):
        columns = [column.alias(name) for name, column in query_columns.items()]
        keyed_requests = to_requests_df(spark, requests).select("request_id", *columns)
        keyed_requests = materialize(
            keyed_requests.withColumn("query", digest(struct(*query_columns)))
        )
        self._askers = keyed_requests.select("request_id", "query")
        self.distinct = keyed_requests.drop("request_id").distinct()

    def reply(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join results with a few rows per ``query`` back to the original requests."""
        return SizedLookup.store(results).join(self._askers, "query", how).drop("query")

    def reply_in_bulk(self, results: DataFrame) -> DataFrame:
        """Like ``reply``, for results that are much larger than the requests table."""
        request_lookup = SizedLookup.measure(self._askers)
        joined = request_lookup.join(
            results if request_lookup.is_small else materialize(results), "query"
        )
        return joined.select("request_id", *results.drop("query").columns)
