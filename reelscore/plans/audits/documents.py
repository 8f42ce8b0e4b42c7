"""Audits for stored documents that are stale or have an invalid track list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from reelscore.functions.albums import (
    DETAIL_SOURCES,
    array_size_or_zero,
    valid_durations,
)
from reelscore.plans.ingest.enrich import get_catalog_details
from reelscore.sources.inputs import DataDir, read_table, read_tables


def find_stale_documents(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return documents whose album is withdrawn, has no stored details, or differs from the catalog."""
    latest_details = get_catalog_details(catalog).withColumnRenamed(
        "album_details", "latest"
    )
    diff_exprs = (
        f"IF(album_details.{field} <=> latest.{field}, NULL, '{field}')"
        for field in DETAIL_SOURCES
        if field != "id"
    )
    status = expr("""
        CASE WHEN latest IS NULL THEN 'withdrawn'
             WHEN album_details IS NULL THEN 'no_details'
             WHEN differences != '' THEN 'changed'
        END""")
    return (
        documents.join(latest_details, "album_id", "left")
        .withColumn("differences", concat_ws(",", *map(expr, diff_exprs)))
        .withColumn("status", status)
        .filter("status IS NOT NULL")
        .selectExpr(
            "album_id",
            "status",
            "IF(status = 'changed', differences, NULL) AS changed_fields",
            "try_subtract(latest.popularity, album_details.popularity) AS popularity_change",
        )
    )


def find_invalid_track_lists(documents: DataFrame) -> DataFrame:
    """Return documents whose embedded tracks are missing, do not match the track count, or lack durations."""
    durations = "album_details.tracks.items.duration_ms"
    track_counts = documents.select(
        "album_id",
        "album_info.total_tracks",
        array_size_or_zero(durations).alias("listed_tracks"),
        (
            array_size_or_zero(durations)
            - array_size_or_zero(valid_durations(durations))
        ).alias("untimed_tracks"),
    )
    problem = expr("""
        CASE WHEN listed_tracks = 0 THEN 'no_list'
             WHEN total_tracks IS NULL THEN 'no_total'
             WHEN listed_tracks < total_tracks THEN 'short_list'
             WHEN listed_tracks > total_tracks THEN 'long_list'
             WHEN untimed_tracks > 0 THEN 'untimed'
        END""")
    checked = track_counts.select(
        "album_id",
        problem.alias("problem"),
        "total_tracks",
        "listed_tracks",
        "untimed_tracks",
    )
    return checked.filter("problem IS NOT NULL")


def stale_soundtracks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the stored documents that no longer match the album catalog, with the fields that changed."""
    return find_stale_documents(
        *read_tables(spark, data_dir, "soundtracks_raw", "album_catalog")
    )


def track_list_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the soundtracks whose total duration is unreliable, with the reason."""
    return find_invalid_track_lists(read_table(spark, data_dir, "soundtracks_raw"))
