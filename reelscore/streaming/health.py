"""Hourly health metrics for the album service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from reelscore.functions.dates import MICROS_PER_MINUTE, utc_hour
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse
from reelscore.streaming.job import StreamJob

LATE_THRESHOLD = 10 * MICROS_PER_MINUTE
CALL_OUTCOME_CONDITIONS = {
    "ok_calls": "http_status = 200",
    "missing_calls": "http_status = 404",
    "throttled_calls": "http_status = 429",
    "failed_calls": "http_status IS NULL OR http_status NOT IN (200, 404, 429)",
    "late_calls": f"unix_micros(logged_at) - unix_micros(requested_at) > {LATE_THRESHOLD}",
}


class HealthMonitor(StreamJob):
    """Counts calls by UTC hour and outcome. Late-arriving rows update their hour; duplicates are dropped.

    The state store retains every response ID, because a call can be redelivered at any time.
    """

    name = "health_monitor"
    inputs = ("album_responses",)
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.hours = self.tables.keyed("hours", ["hour_start"])

    def transform(self, responses_df: DataFrame) -> DataFrame:
        outcome_counts = (
            count_if(expr(condition)).alias(name)
            for name, condition in CALL_OUTCOME_CONDITIONS.items()
        )
        return (
            responses_df.select(
                "response_id", "requested_at", "logged_at", "http_status"
            )
            .dropDuplicates(["response_id"])
            .groupBy(utc_hour("requested_at").alias("hour_start"))
            .agg(count("*").alias("calls"), *outcome_counts)
            .withColumn("error_rate", expr("(throttled_calls + failed_calls) / calls"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df.coalesce(1), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_lookup_health(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Stream the service log into hourly counts of calls, throttling, failures and late log rows."""
    return HealthMonitor(Warehouse(spark, out_dir)).replay(data_dir)
