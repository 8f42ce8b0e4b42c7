"""Soundtrack popularity broken down by genre, rating, decade, year and record label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, desc, expr

from reelscore.functions.dates import album_year, decade, release_year
from reelscore.functions.text import title_key
from reelscore.operators.ranking import top_k_per_group
from reelscore.plans.relations import (
    explode_genres,
    explode_genres_with_overall,
    read_movies_and_soundtracks,
    with_score,
)
from reelscore.sources.inputs import DataDir, read_table

SCORE_BANDS = {
    "score_under_20": "score < 20",
    "score_20_39": "score BETWEEN 20 AND 39",
    "score_40_59": "score BETWEEN 40 AND 59",
    "score_60_79": "score BETWEEN 60 AND 79",
    "score_80_up": "score >= 80",
    "no_score": "score IS NULL",
}


def build_score_grid(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Count rated movies by genre, integer rating and soundtrack score band."""
    rated = explode_genres(
        with_score(movies.filter("vote_average IS NOT NULL"), soundtracks)
    )
    band_counts = (
        count_if(expr(predicate)).alias(band) for band, predicate in SCORE_BANDS.items()
    )
    return rated.groupBy(
        "genre_id", expr("int(floor(vote_average)) AS rating_band")
    ).agg(*band_counts)


def build_decade_cube(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Compute counts and means by genre and decade, with subtotals for each dimension and a grand total.

    Rolling up genres would double-count multi-genre movies. Instead, each movie gets an extra row with a null
    genre that represents all genres, and only the decade is rolled up.
    """
    exploded = explode_genres_with_overall(
        with_score(movies, soundtracks).withColumn("decade", decade(release_year()))
    )
    cube = exploded.groupingSets(
        [["genre_id", "decade"], ["genre_id"]], "genre_id", "decade"
    ).agg(
        expr("grouping(decade) = 0 AS by_decade"),
        count("*").alias("movie_count"),
        count("score").alias("scored_count"),
        avg("vote_average").alias("avg_rating"),
        avg("score").alias("avg_score"),
    )
    level_sql = "IF(genre_id IS NULL, IF(by_decade, 'decade', 'all'), IF(by_decade, 'genre_decade', 'genre'))"
    return cube.selectExpr(f"{level_sql} AS level", "*").drop("by_decade")


def rank_albums_by_year(
    movies: DataFrame, soundtracks: DataFrame, album_count: int = 3
) -> DataFrame:
    """Return the most popular albums per genre and movie release year, each with its lowest movie id in that group."""
    order_by = [desc("Soundtrack_Popularity"), "album_id"]
    scored_albums = soundtracks.filter("Soundtrack_Popularity IS NOT NULL").select(
        "*", title_key("Movie_Title")
    )
    # Prune before the join: an album outside the top k for its title cannot be in the top k of any group.
    candidates = top_k_per_group(
        scored_albums, ["title_lower"], order_by, album_count
    ).drop("rank")
    dated_movies = movies.withColumn("release_year", release_year()).filter(
        "release_year IS NOT NULL"
    )
    releases = (
        explode_genres(dated_movies)
        .groupBy(title_key("title"), "genre_id", "release_year")
        .agg(F.min("movie_id").alias("movie_id"))
    )
    keys = ["genre_id", "release_year"]
    ranked = top_k_per_group(
        releases.join(candidates, "title_lower"), keys, order_by, album_count
    )
    return ranked.select(
        *keys, "rank", "album_id", "movie_id", "Movie_Title", "Soundtrack_Popularity"
    )


def rank_labels_by_year(documents: DataFrame, label_count: int = 5) -> DataFrame:
    """Return the top record labels by album count for each album year, ignoring case and surrounding spaces."""
    albums = documents.select(
        album_year("album_details.release_date").alias("album_year"),
        expr("lower(trim(album_details.label)) AS label"),
        "album_details.popularity",
    ).filter("album_year IS NOT NULL AND label != ''")
    counts = albums.groupBy("album_year", "label").agg(
        count("*").alias("album_count"), avg("popularity").alias("avg_popularity")
    )
    top_labels = top_k_per_group(
        counts, ["album_year"], [desc("album_count"), "label"], label_count
    )
    return top_labels.join(
        albums.groupBy("album_year").count(), "album_year"
    ).selectExpr(
        "album_year",
        "rank",
        "label",
        "album_count",
        "album_count / count AS share",
        "avg_popularity",
    )


def rating_popularity_grid(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cross-tabulate each genre's movies by rating and soundtrack popularity, as a scalable binned scatter plot."""
    return build_score_grid(*read_movies_and_soundtracks(spark, data_dir))


def genre_decade_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate movie and soundtrack metrics by genre and decade, with subtotals that count each movie once."""
    return build_decade_cube(*read_movies_and_soundtracks(spark, data_dir))


def top_soundtracks_by_year(
    spark: SparkSession, data_dir: DataDir, album_count: int = 3
) -> DataFrame:
    """List the most popular soundtracks for every genre and movie release year."""
    return rank_albums_by_year(
        *read_movies_and_soundtracks(spark, data_dir), album_count
    )


def label_share_by_year(
    spark: SparkSession, data_dir: DataDir, label_count: int = 5
) -> DataFrame:
    """List each year's top record labels and their share of the stored soundtracks."""
    return rank_labels_by_year(
        read_table(spark, data_dir, "soundtracks_raw"), label_count
    )
