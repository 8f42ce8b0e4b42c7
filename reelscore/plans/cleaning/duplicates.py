"""Duplicate detection and removal for hits, movies and albums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, size, struct, when

from reelscore.functions.albums import valid_durations
from reelscore.functions.text import has_text
from reelscore.operators.joins import lookup_join
from reelscore.plans.stores import read_current_hits, rewrite_hit_log
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import (
    DataDir,
    as_inputs,
    get_maintained_table,
    read_table,
)
from reelscore.sources.tables import Warehouse

# Albums with fewer tracks can have identical durations by chance.
MIN_REISSUE_TRACKS = 3
_DEDUPED = "distinct"


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Keep the earliest hit per search term and album, adding ``copies`` and the first and last search times.

    Keeping the lowest ``seq`` preserves each album's owning title.
    """
    groups = hits.filter("raw_data.id IS NOT NULL").groupBy(
        "search_term", "raw_data.id"
    )
    return groups.agg(
        min_by(struct(*hits.columns), "seq").alias("kept"),
        count("*").alias("copies"),
        F.min("searched_at").alias("first_searched_at"),
        F.max("searched_at").alias("last_searched_at"),
    ).select("kept.*", "copies", "first_searched_at", "last_searched_at")


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the latest fetched movie per title and release date, adding ``copies`` and ``first_movie_id``.

    The release date distinguishes remakes. Movies missing a title or date are never merged with other movies.
    """
    fallback_key = when(
        ~(has_text("title") & has_text("release_date")), col("movie_id")
    )
    return (
        movies.groupBy("title", "release_date", fallback_key)
        .agg(
            max_by(struct(*movies.columns), struct("fetched_at", "movie_id")).alias(
                "kept"
            ),
            count("*").alias("copies"),
            F.min("movie_id").alias("first_movie_id"),
        )
        .select("kept.*", "copies", "first_movie_id")
    )


def find_duplicate_recordings(
    catalog: DataFrame, min_tracks: int = MIN_REISSUE_TRACKS
) -> DataFrame:
    """Find albums with identical track durations, ignoring order. The most popular is the group's main album."""
    recordings = catalog.selectExpr(
        "id AS album_id",
        "popularity",
        "sort_array(tracks.items.duration_ms) AS durations",
    ).filter(
        (size("durations") >= min_tracks)
        & (valid_durations("durations") == col("durations"))
    )
    groups = recordings.groupBy("durations").agg(
        expr(
            "min_by(album_id, struct(popularity IS NULL, -bigint(popularity), album_id)) AS main_album_id"
        ),
        count("*").alias("group_size"),
    )
    duplicates = lookup_join(
        recordings, groups.filter("group_size > 1"), "durations", salt_by="album_id"
    )
    return duplicates.selectExpr(
        "album_id", "main_album_id", "group_size", "size(durations) AS listed_tracks"
    )


def compact_hit_log(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the hit log without the duplicates caused by reruns, and quarantine hits without an album id."""
    warehouse = Warehouse(spark, out_dir)
    hits = read_current_hits(warehouse, data_dir)
    deduplicated = checkpoint(deduplicate_hits(hits))
    warehouse.log("hits_without_album").append_missing(
        hits.filter("raw_data.id IS NULL"), "seq"
    )
    rewrite_hit_log(warehouse, data_dir, deduplicated.select(*hits.columns))
    return deduplicated.selectExpr(
        *(
            "seq",
            "search_term",
            "raw_data.id AS album_id",
            "raw_data.name AS album_name",
        ),
        *("copies", "first_searched_at", "last_searched_at"),
    )


def dedupe_movies(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the movie table with only the latest record per movie, for later jobs using the same ``out_dir``.

    Movies are read from that directory's latest ``load_movie_files`` commit if there is one and no explicit source
    is set, otherwise from the input. This job never reads its own previous output, so a rerun picks up new movies.
    """
    table = get_maintained_table(Warehouse(spark, out_dir), "movies")
    inputs = as_inputs(data_dir, warehouse=None)
    load_commits = [commit for commit in table.commits() if commit.tag != _DEDUPED]
    if load_commits and "movies" not in inputs.sources:
        movies = table.read(load_commits[-1]).drop("release_year")
    else:
        movies = read_table(spark, inputs, "movies")
    deduplicated = checkpoint(deduplicate_movies(movies))
    table.write(deduplicated.select(*movies.columns), tag=_DEDUPED)
    return deduplicated.drop("genre_ids", "fetched_at")


def album_reissues(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group the catalog albums that are the same recording under different ids."""
    return find_duplicate_recordings(read_table(spark, data_dir, "album_catalog"))
