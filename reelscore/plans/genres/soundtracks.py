"""Soundtrack statistics per genre.

Movies and soundtracks join many-to-many on title, so remakes and reissues fan out. The metrics cover every
movie-soundtrack pair, but use pre-aggregated counts as weights to avoid materializing the pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, desc, explode, expr, trim
from pyspark.sql.types import ArrayType

from reelscore.functions.albums import credit_pieces
from reelscore.functions.numbers import rounded_mean
from reelscore.functions.text import title_key
from reelscore.operators.joins import lookup_join
from reelscore.operators.ordered import exact_quantiles
from reelscore.operators.ranking import top_k_per_group
from reelscore.plans.genres.names import get_listed_genre_ids
from reelscore.plans.relations import (
    explode_genres,
    join_by_title,
    read_movies_and_soundtracks,
    count_movies_by_title_genre,
)
from reelscore.sources.inputs import DataDir, read_table

COMPOSER_COUNT = 3
MS_PER_MINUTE = 60_000
LENGTH_QUANTILES = {
    "p25_minutes": 0.25,
    "median_minutes": 0.5,
    "p75_minutes": 0.75,
    "p95_minutes": 0.95,
}


def aggregate_tracks_by_title(soundtracks: DataFrame) -> DataFrame:
    """Per lowercased title, count the soundtracks that have a track count (``pairs``) and sum their ``tracks``."""
    return soundtracks.groupBy(title_key("Movie_Title")).agg(
        count("Total_Tracks").alias("pairs"),
        F.sum("Total_Tracks").cast("double").alias("tracks"),
    )


def with_track_counts(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Left join each movie to the ``aggregate_tracks_by_title`` totals for its title."""
    return join_by_title(movies, aggregate_tracks_by_title(soundtracks), "left")


def compute_track_averages(
    movies: DataFrame,
    soundtracks: DataFrame,
    genres: DataFrame,
    genre_id: int | None = None,
) -> DataFrame:
    """Compute the mean track count per listed or referenced genre, rounded to two decimals; 0.0 if it has no pairs."""
    genre_movies = explode_genres(with_track_counts(movies, soundtracks), genre_id)
    return _compute_mean_tracks(genre_movies, get_listed_genre_ids(genres, genre_id))


def compute_track_averages_from_titles(
    title_counts: DataFrame, soundtracks: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the same result as ``compute_track_averages`` from the output of ``count_movies_by_title_genre``."""
    joined = title_counts.join(
        aggregate_tracks_by_title(soundtracks), "title_lower", "left"
    )
    weighted = joined.selectExpr(
        "genre_id", "pairs * movies AS pairs", "tracks * movies AS tracks"
    )
    return _compute_mean_tracks(weighted, get_listed_genre_ids(genres))


def count_composer_mentions(
    movies: DataFrame, soundtracks: DataFrame, genre_id: int | None = None
) -> DataFrame:
    """Count each name in ``Artists`` over each genre's pairs. Strings are split on commas; array elements are not."""
    return count_mentions_from_titles(
        count_movies_by_title_genre(movies, genre_id), soundtracks
    )


def count_mentions_from_titles(
    title_counts: DataFrame, soundtracks: DataFrame
) -> DataFrame:
    """Compute the same result as ``count_composer_mentions`` from the output of ``count_movies_by_title_genre``."""
    is_array = isinstance(soundtracks.schema["Artists"].dataType, ArrayType)
    artist_names = array_compact("Artists") if is_array else credit_pieces("Artists")
    exploded = soundtracks.withColumn("piece", explode(artist_names))
    mentions_by_title = exploded.groupBy(
        title_key("Movie_Title"), trim("piece").alias("Composer")
    ).count()
    return (
        lookup_join(mentions_by_title, title_counts, "title_lower", salt_by="Composer")
        .groupBy("genre_id", "Composer")
        .agg(expr("sum(count * movies) AS count"))
    )


def rank_composers_by_mentions(
    mentions: DataFrame, composer_count: int = COMPOSER_COUNT
) -> DataFrame:
    """Return the most mentioned composers per genre, breaking ties by name in ascending order."""
    ranked = top_k_per_group(
        mentions, ["genre_id"], [desc("count"), "Composer"], composer_count
    )
    return ranked.select("genre_id", "rank", "Composer", "count")


def compute_length_distribution(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of soundtrack duration in minutes, counting each album once per genre."""
    durations = soundtracks.filter("Total_Soundtrack_Duration_ms > 0").select(
        "album_id",
        title_key("Movie_Title"),
        (col("Total_Soundtrack_Duration_ms") / MS_PER_MINUTE).alias("minutes"),
    )
    genre_albums = lookup_join(
        durations,
        count_movies_by_title_genre(movies),
        "title_lower",
        salt_by="album_id",
    )
    stats = exact_quantiles(genre_albums, ["genre_id"], "minutes", LENGTH_QUANTILES)
    return stats.withColumnsRenamed({"count": "album_count", "mean": "mean_minutes"})


def avg_track_count(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Return the average number of tracks on the soundtracks of each genre's movies."""
    genres = read_table(spark, data_dir, "genres")
    return compute_track_averages(
        *read_movies_and_soundtracks(spark, data_dir), genres, genre_id
    )


def top_composers(
    spark: SparkSession,
    data_dir: DataDir,
    genre_id: int | None = None,
    composer_count: int = COMPOSER_COUNT,
) -> DataFrame:
    """List the most frequent composer names on each genre's soundtracks."""
    mentions = count_composer_mentions(
        *read_movies_and_soundtracks(spark, data_dir), genre_id
    )
    return rank_composers_by_mentions(mentions, composer_count)


def soundtrack_length_by_genre(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the exact distribution of soundtrack duration per genre."""
    return compute_length_distribution(*read_movies_and_soundtracks(spark, data_dir))


def _compute_mean_tracks(
    track_counts: DataFrame, listed_genre_ids: DataFrame
) -> DataFrame:
    totals = (
        track_counts.unionByName(listed_genre_ids, allowMissingColumns=True)
        .groupBy("genre_id")
        .agg(
            expr("coalesce(sum(pairs), 0) AS pair_count"),
            F.sum("tracks").alias("tracks"),
        )
    )
    return totals.select(
        "genre_id",
        "pair_count",
        rounded_mean("tracks", "pair_count").alias("avg_tracks"),
    )
