"""Parse raw service responses into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from reelscore.functions.albums import array_size_or_zero, total_duration
from reelscore.functions.documents import get_integer, get_typed_value, with_json_object
from reelscore.scratch import stage
from reelscore.sources import schemas
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import Warehouse


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``: the parsed body of an HTTP 200 response if it is a valid JSON object, else null."""
    return with_json_object(
        responses, expr("IF(http_status = 200, body, NULL)"), "document"
    )


def catalog_fields() -> list[Column]:
    """Return expressions that extract the album catalog columns, including nested ones, from ``document``."""
    schema = StructType.fromDDL(schemas.ALBUM_CATALOG)
    return [
        get_typed_value("document", f"$.{field.name}", field.dataType).alias(field.name)
        for field in schema
    ]


def extract_popularity_readings(responses: DataFrame) -> DataFrame:
    """Extract non-null ``popularity`` readings from successful responses, without deduplicating redeliveries."""
    popularity = get_integer("document", "$.popularity").alias("popularity")
    parsed = with_document(responses.filter("http_status = 200"))
    readings = parsed.select("album_id", "requested_at", "response_id", popularity)
    return readings.filter("popularity IS NOT NULL")


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate responses and split them into typed albums and failures with an ``outcome`` and raw body.

    Each body is parsed once, eagerly, into a staging table partitioned by outcome that both results read.
    """
    outcome = """CASE WHEN document IS NOT NULL THEN 'ok' WHEN http_status = 200 THEN 'bad_body'
                      WHEN http_status = 404 THEN 'not_found' ELSE 'failed' END AS outcome"""
    parsed = with_document(responses.dropDuplicates(["response_id"]))
    parsed = parsed.withColumn("body", expr("IF(document IS NULL, body, NULL)"))
    staged = stage(
        parsed.select(*responses.columns, *catalog_fields(), expr(outcome)), "outcome"
    )
    fields = StructType.fromDDL(schemas.ALBUM_CATALOG).names
    albums = staged.filter("outcome = 'ok'").select(
        "response_id", "album_id", "requested_at", *fields
    )
    return albums, staged.filter("outcome != 'ok'").drop(*fields)


def parse_album_responses(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write valid responses as typed albums, quarantine failed and malformed ones, and list both."""
    albums, failures = split_responses(read_table(spark, data_dir, "album_responses"))
    albums, failures = Warehouse(spark, out_dir).publish(
        parsed_responses=albums, quarantined_responses=failures
    )
    return albums.select(
        "response_id",
        "album_id",
        lit("ok").alias("outcome"),
        *("name", "album_type", "label", "total_tracks", "popularity"),
        array_size_or_zero("tracks.items").alias("listed_tracks"),
        total_duration("tracks.items.duration_ms").alias("duration_ms"),
    ).unionByName(
        failures.select("response_id", "album_id", "outcome"), allowMissingColumns=True
    )
