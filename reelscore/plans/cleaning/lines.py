"""Cleaning and importing the JSON Lines export of the legacy schemaless store, where values can be of any type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, nullif

from reelscore.functions.albums import joined_names, total_duration
from reelscore.functions.documents import (
    get_artist_names,
    get_track_durations,
    get_integer,
    get_string,
    get_typed_value,
    with_json_object,
)
from reelscore.operators.ranking import first_per_group
from reelscore.plans.stores import read_current_documents
from reelscore.scratch import checkpoint, stage
from reelscore.sources import schemas
from reelscore.sources.inputs import DataDir, read_lines
from reelscore.sources.tables import Warehouse


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed ``document`` and non-empty ``album_id``; either is null if the line has none."""
    parsed = with_json_object(lines, "line", "document")
    return parsed.withColumn(
        "album_id", nullif(get_string("document", "$.album_info.album_id"), lit(""))
    )


def clean_fields() -> list[Column]:
    """Return the expressions that extract the clean soundtrack columns from ``document``."""
    durations = get_track_durations("document", "$.album_details.tracks.items")
    return [
        get_string("document", "$.movie_title").alias("Movie_Title"),
        get_integer("document", "$.album_details.popularity").alias(
            "Soundtrack_Popularity"
        ),
        get_integer("document", "$.album_info.total_tracks").alias("Total_Tracks"),
        joined_names(get_artist_names("document", "$.album_info.artists")).alias(
            "Artists"
        ),
        total_duration(durations).alias("Total_Soundtrack_Duration_ms"),
    ]


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that have no album id, with the rejection ``reason``."""
    reason = "IF(document IS NULL, 'not_an_object', 'no_album_id') AS reason"
    return parsed.filter("album_id IS NULL").selectExpr("line_no", "line", reason)


def build_import_documents(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Convert the last line of each album not in ``existing`` to a document in the store's schema."""
    valid_lines = parsed.filter("album_id IS NOT NULL").select(
        "album_id", "line_no", "document"
    )
    new_albums = first_per_group(valid_lines, ["album_id"], [desc("line_no")]).join(
        existing, "album_id", "left_anti"
    )
    album_info = get_typed_value("document", "$.album_info", schemas.ALBUM_INFO)
    return new_albums.select(
        "album_id",
        get_string("document", "$.movie_title").alias("movie_title"),
        album_info.withField(
            "artists", get_artist_names("document", "$.album_info.artists")
        ).alias("album_info"),
        get_typed_value("document", "$.album_details", schemas.ALBUM_DETAILS).alias(
            "album_details"
        ),
        lit(None).cast("string").alias("note"),
    )


def clean_soundtrack_lines(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Flatten every line that is a JSON object into a clean table, and quarantine all other lines."""
    parsed = parse_lines(read_lines(spark, data_dir))
    quarantine_cols = expr("IF(document IS NULL, line, NULL) AS line"), expr(
        "document IS NULL AS broken"
    )
    staged = stage(parsed.select("line_no", *clean_fields(), *quarantine_cols))
    clean, _ = Warehouse(spark, out_dir).publish(
        clean_lines=staged.filter("NOT broken").drop("line", "broken"),
        quarantined_lines=staged.filter("broken").select("line_no", "line"),
    )
    return clean


def import_soundtrack_lines(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Insert the export's albums without overwriting the store's newer documents, and list each album's origin."""
    warehouse = Warehouse(spark, out_dir)
    existing = read_current_documents(warehouse, data_dir)
    parsed = checkpoint(parse_lines(read_lines(spark, data_dir)))
    merged, _ = warehouse.publish(
        soundtracks_raw=existing.unionByName(build_import_documents(parsed, existing)),
        import_rejects=get_rejected_lines(parsed),
    )
    return merged.join(
        existing.selectExpr("album_id", "'store' AS origin"), "album_id", "left"
    ).selectExpr(
        "album_id",
        "coalesce(origin, 'export') AS origin",
        "movie_title",
        "album_info.total_tracks",
        "album_details.popularity",
        "note",
    )
