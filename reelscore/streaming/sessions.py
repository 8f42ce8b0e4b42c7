"""Sessionize API calls per album to expose retry storms and abandoned lookups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from reelscore.functions.dates import MICROS_PER_MINUTE, time_bucket
from reelscore.operators.joins import broadcast_if_small
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse
from reelscore.streaming.job import StreamJob

MAX_GAP = 10 * MICROS_PER_MINUTE


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each album's sessions that are at most ``MAX_GAP`` apart. A single call also counts as a session.

    Sessions starting in the same ``MAX_GAP``-wide time bucket always merge, so they are pre-aggregated
    before any shuffle. This limits each window partition to one row per time bucket, even for hot keys.
    """
    bucketed_df = _aggregate_sessions(sessions_df, time_bucket("first_at", MAX_GAP))
    album_window = Window.partitionBy("album_id").orderBy("first_at")
    previous_end = F.max("last_call.at").over(
        album_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "opens", unix_micros("first_at") - unix_micros(previous_end) > MAX_GAP
    )
    return _aggregate_sessions(
        flagged_df.withColumn("number", count_if("opens").over(album_window)),
        col("number"),
    )


class SessionTracker(StreamJob):
    """Merge each micro-batch of calls into the stored sessions. A late-arriving call may merge two sessions."""

    name = "session_tracker"
    inputs = ("album_responses",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sessions = self.tables.keyed("sessions", ["album_id", "first_at"])

    def transform(self, responses_df: DataFrame) -> DataFrame:
        calls_df = responses_df.select(
            "response_id", "album_id", "requested_at", "http_status"
        )
        return calls_df.dropDuplicates(["response_id"]).selectExpr(
            "album_id",
            "requested_at AS first_at",
            "struct(requested_at AS at, response_id, http_status) AS last_call",
            "1L AS calls",
            "bigint(http_status <=> 200) AS ok_calls",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = batch_df.limit(0)
        if self.sessions.exists():
            cutoff_micros = batch_df.agg(
                unix_micros(F.min("first_at")) - MAX_GAP
            ).first()[0]
            is_recent = col("last_call.at") >= timestamp_micros(
                lit(cutoff_micros).cast("bigint")
            )
            existing_df = self.sessions.read(
                broadcast_if_small(batch_df.select("album_id").distinct()),
                recent=is_recent,
            )
        self.sessions.replace(
            existing_df, merge_sessions(batch_df.unionByName(existing_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read().selectExpr(
            "album_id",
            "first_at",
            "last_call.at AS last_at",
            "calls",
            "ok_calls",
            "last_call.http_status AS last_status",
        )


def stream_lookup_sessions(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the service log and return per-album sessions, split by inactivity gaps of over ten minutes."""
    return SessionTracker(Warehouse(spark, out_dir)).replay(data_dir)


def _aggregate_sessions(sessions_df: DataFrame, group_key: Column) -> DataFrame:
    aggregated_df = sessions_df.groupBy("album_id", group_key.alias("_together")).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_call").alias("last_call"),
        F.sum("calls").alias("calls"),
        F.sum("ok_calls").alias("ok_calls"),
    )
    return aggregated_df.drop("_together")
