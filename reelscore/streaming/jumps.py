"""Detect days on which an album's popularity rises or drops sharply."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, try_subtract

from reelscore.functions.dates import utc_day
from reelscore.operators.joins import broadcast_if_small
from reelscore.plans.responses.parsing import extract_popularity_readings
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse
from reelscore.streaming.job import StreamJob

MIN_CHANGE = 10


def detect_popularity_jumps(
    daily_df: DataFrame, min_change: int = MIN_CHANGE
) -> DataFrame:
    """Return days whose popularity differs by at least ``min_change`` from the album's previous recorded day."""
    # Each window partition has one row per calendar day, regardless of how many readings the album has.
    album_window = Window.partitionBy("album_id").orderBy("day")
    return daily_df.select(
        "album_id",
        "day",
        "popularity",
        lag("day").over(album_window).alias("previous_day"),
        try_subtract("popularity", lag("popularity").over(album_window)).alias(
            "change"
        ),
    ).filter(F.abs("change") >= min_change)


class JumpDetector(StreamJob):
    """Upsert each album's latest reading per UTC day and recompute alerts for the albums in each micro-batch.

    Late-arriving readings may therefore insert, update or delete alerts. Only the affected albums' buckets are read.
    """

    name = "jump_detector"
    inputs = ("album_responses",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        latest_first = desc("requested_at"), desc("response_id")
        self.days = self.tables.keyed(
            "days", ["album_id", "day"], *latest_first, bucket_by=["album_id"]
        )
        self.alerts = self.tables.keyed(
            "alerts", ["album_id", "day"], bucket_by=["album_id"]
        )

    def transform(self, responses_df: DataFrame) -> DataFrame:
        return extract_popularity_readings(responses_df).withColumn(
            "day", utc_day("requested_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(self.days.winners(batch_df), batch_id)
        album_ids_df = broadcast_if_small(batch_df.select("album_id").distinct())
        alerts_df = detect_popularity_jumps(self.days.read(album_ids_df))
        existing_df = (
            self.alerts.read(album_ids_df)
            if self.alerts.exists()
            else alerts_df.limit(0)
        )
        self.alerts.replace(existing_df, alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_popularity_jumps(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the service log and return alerts for days on which an album's popularity changes by ten or more."""
    return JumpDetector(Warehouse(spark, out_dir)).replay(data_dir)
