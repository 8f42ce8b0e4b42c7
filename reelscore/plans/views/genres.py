"""Views of the intermediate steps of the genre dashboard."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.plans.genres.names import find_genre_id, get_listed_genre_ids
from reelscore.plans.genres.report import DEFAULT_GENRE, build_dashboard_labels
from reelscore.plans.genres.soundtracks import avg_track_count
from reelscore.plans.genres.stats import genre_stats
from reelscore.plans.genres.top_movies import (
    MIN_VOTES,
    POOL_SIZE,
    build_candidate_pool,
    rating_popularity_fit,
    filter_by_min_votes,
)
from reelscore.plans.relations import explode_genres
from reelscore.sources.inputs import DataDir, read_table, read_tables


def genre_memberships(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per movie and genre."""
    return explode_genres(read_table(spark, data_dir, "movies")).select(
        "movie_id", "genre_id"
    )


def movies_in_genre(
    spark: SparkSession, data_dir: DataDir, genre_id: int = 12
) -> DataFrame:
    """List the movies in one genre, once each even if ``genre_ids`` contains duplicates."""
    return explode_genres(read_table(spark, data_dir, "movies"), genre_id).select(
        "genre_id", "movie_id", "title"
    )


def movies_in_named_genre(
    spark: SparkSession, data_dir: DataDir, genre_name: str = DEFAULT_GENRE
) -> DataFrame:
    """List the movies in a genre by case-insensitive name; an unknown name returns no rows."""
    genre_id = find_genre_id(read_table(spark, data_dir, "genres"), genre_name)
    if genre_id is None:
        return movies_in_genre(spark, data_dir).filter("false")
    return movies_in_genre(spark, data_dir, genre_id)


def widely_voted_movies(
    spark: SparkSession, data_dir: DataDir, min_votes: int = MIN_VOTES
) -> DataFrame:
    """List each genre's movies that pass the vote threshold for the top movies ranking."""
    return filter_by_min_votes(
        read_table(spark, data_dir, "movies"), min_votes=min_votes
    )


def candidate_movies(
    spark: SparkSession, data_dir: DataDir, pool_size: int = POOL_SIZE
) -> DataFrame:
    """List each genre's top-rated candidates, selected before the join to soundtracks."""
    return build_candidate_pool(
        read_table(spark, data_dir, "movies"), pool_size=pool_size
    )


def genres_with_timeline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag whether each listed genre has any timeline rows to plot."""
    movies, genres = read_tables(spark, data_dir, "movies", "genres")
    timeline_genres = explode_genres(
        movies.filter("release_date IS NOT NULL")
    ).selectExpr("genre_id", "true AS has_timeline")
    flagged = (
        get_listed_genre_ids(genres)
        .distinct()
        .join(timeline_genres.distinct(), "genre_id", "left")
    )
    return flagged.fillna({"has_timeline": False})


def genre_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Format each genre's metrics as dashboard labels."""
    stats = genre_stats(spark, data_dir)
    fit = rating_popularity_fit(spark, data_dir)
    return build_dashboard_labels(stats, fit, avg_track_count(spark, data_dir))
