"""Derived relations shared by jobs across subject areas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
)

from reelscore.functions.albums import (
    artist_names,
    distinct_names,
    joined_names,
    total_duration,
)
from reelscore.functions.text import title_key
from reelscore.operators.joins import lookup_join
from reelscore.sources.inputs import DataDir, read_table

# Completeness check for a clean soundtrack row. Artists and duration are never null, so they need no check.
IS_COMPLETE = "Soundtrack_Popularity IS NOT NULL AND Total_Tracks IS NOT NULL"


def genre_set() -> Column:
    """Return a movie's distinct non-null genre ids as a sorted array that is never null."""
    return expr(
        "coalesce(sort_array(array_except(genre_ids, array(NULL))), array())"
    ).alias("genre_set")


def explode_genres(movies: DataFrame, genre_id: int | None = None) -> DataFrame:
    """Return one row per movie and distinct non-null ``genre_id``, optionally filtered to a single genre."""
    if genre_id is not None:
        return movies.filter(array_contains("genre_ids", genre_id)).withColumn(
            "genre_id", lit(genre_id)
        )
    return movies.withColumn("genre_id", explode(array_distinct("genre_ids"))).filter(
        "genre_id IS NOT NULL"
    )


def explode_genres_with_overall(movies: DataFrame) -> DataFrame:
    """Like ``explode_genres``, but add a null ``genre_id`` row per movie so overall totals count it once."""
    return movies.withColumn(
        "genre_id",
        expr("explode(array_union(coalesce(genre_ids, array()), array(NULL)))"),
    )


def with_album_id(hits: DataFrame) -> DataFrame:
    """Add a nullable ``album_id`` column to the hit log unless it already has one."""
    return (
        hits
        if "album_id" in hits.columns
        else hits.withColumn("album_id", col("raw_data.id"))
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the stored documents into the clean soundtrack table, one row per document.

    The track count and artists come from the search hit, the popularity and durations from the album
    details. The duration covers only the embedded tracks, regardless of the track count.
    """
    artists = artist_names(
        "album_info.artists",
        documents.schema["album_info"].dataType["artists"].dataType,
    )
    return documents.select(
        "album_id",
        col("movie_title").alias("Movie_Title"),
        col("album_details.popularity").alias("Soundtrack_Popularity"),
        col("album_info.total_tracks").alias("Total_Tracks"),
        joined_names(artists).alias("Artists"),
        total_duration("album_details.tracks.items.duration_ms").alias(
            "Total_Soundtrack_Duration_ms"
        ),
    )


def read_soundtracks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the clean soundtrack table as a view of the document store; unused fields are pruned."""
    return flatten_documents(read_table(spark, data_dir, "soundtracks_raw"))


def read_movies_and_soundtracks(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    """Read the movie and soundtrack tables, the inputs to most analyses."""
    return read_table(spark, data_dir, "movies"), read_soundtracks(spark, data_dir)


def join_by_title(
    movies: DataFrame, title_aggregates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join movies to per-title soundtrack aggregates on the lower-cased title.

    Remakes and reissues make the title a many-to-many join key. Pre-aggregating one side prevents
    fan-out and keeps the join linear, however common a title is.
    """
    return lookup_join(
        movies.select("*", title_key("title")),
        title_aggregates,
        "title_lower",
        how,
        salt_by="movie_id",
    )


def with_score(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Add ``score``, the maximum popularity of the soundtracks matching the movie's title."""
    scores = soundtracks.groupBy(title_key("Movie_Title")).agg(
        F.max("Soundtrack_Popularity").alias("score")
    )
    return join_by_title(movies, scores, "left")


def count_movies_by_title_genre(
    movies: DataFrame, genre_id: int | None = None
) -> DataFrame:
    """Count movies per lower-cased title and genre."""
    return (
        explode_genres(movies, genre_id)
        .groupBy(title_key("title"), "genre_id")
        .agg(count("*").alias("movies"))
    )


def explode_title_credits(documents: DataFrame, *excluded_names: str) -> DataFrame:
    """Return one row per stored album and distinct ``composer``, with the lower-cased movie title."""
    composers = explode(distinct_names("album_info.artists", *excluded_names))
    return documents.select(title_key("movie_title"), composers.alias("composer"))
