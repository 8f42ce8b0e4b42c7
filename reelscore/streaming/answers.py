"""Match search hits to successful album lookups made within an hour of the search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, expr

from reelscore.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, time_bucket
from reelscore.operators.joins import broadcast_if_small
from reelscore.operators.ordered import asof_join
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse
from reelscore.streaming.job import StreamJob

MAX_WAIT = MICROS_PER_HOUR


def match_first_responses(events_df: DataFrame) -> DataFrame:
    """Join each hit to the first response for its album within ``MAX_WAIT``, or to nulls if there is none."""
    hits_df = events_df.filter("is_hit").selectExpr(
        "id AS seq", "album_id", "at AS searched_at"
    )
    responses_df = events_df.filter("NOT is_hit").selectExpr(
        "id AS response_id", "album_id", "at AS answered_at"
    )
    return (
        asof_join(
            hits_df,
            responses_df,
            "album_id",
            "searched_at",
            "answered_at",
            tiebreak="response_id",
            forward=True,
        )
        .withColumn("wait", expr("unix_micros(answered_at) - unix_micros(searched_at)"))
        .selectExpr(
            "seq",
            "album_id",
            f"IF(wait <= {MAX_WAIT}, response_id, NULL) AS response_id",
            f"IF(wait <= {MAX_WAIT}, wait, NULL) AS wait",
        )
    )


class ResponseMatcher(StreamJob):
    """Matches the stream of search hits with the stream of successful lookups.

    A stream-stream join would produce every hit-response pair for a hot album and would need a watermark to emit
    unmatched hits. Instead, both streams are upserted into one event table. Each batch recomputes matches only for
    its own albums and its own and adjacent hours, and a stored match is replaced only by an earlier response.
    """

    name = "answer_matcher"
    inputs = ("movie_albums", "album_responses")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.events = self.tables.keyed("events", ["album_id", "slot", "is_hit", "id"])
        self.matches = self.tables.keyed(
            "matches", ["seq"], asc_nulls_last("wait"), asc("response_id")
        )

    def transform(self, hits_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        searches_df = hits_df.filter("raw_data.id IS NOT NULL").selectExpr(
            "raw_data.id AS album_id",
            "true AS is_hit",
            "seq AS id",
            "searched_at AS at",
        )
        lookups_df = responses_df.filter("http_status = 200").selectExpr(
            "album_id", "false AS is_hit", "response_id AS id", "requested_at AS at"
        )
        return searches_df.unionByName(lookups_df).withColumn(
            "slot", time_bucket("at", MAX_WAIT)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.upsert(batch_df, batch_id)
        affected_keys_df = batch_df.selectExpr(
            "album_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        )
        min_slot = affected_keys_df.agg(F.min("slot")).first()[0]
        events_df = self.events.read(
            broadcast_if_small(affected_keys_df.distinct()),
            recent=col("slot") >= min_slot,
        )
        self.matches.upsert(match_first_responses(events_df), batch_id)

    def result(self) -> DataFrame:
        wait_seconds = f"wait DIV {MICROS_PER_SECOND} AS wait_seconds"
        return self.matches.read().selectExpr(
            "seq", "album_id", "response_id", wait_seconds
        )


def stream_hit_lookup_join(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the search hits and lookups, matching each hit to its first successful lookup within an hour."""
    return ResponseMatcher(Warehouse(spark, out_dir)).replay(data_dir)
