"""Career statistics per composer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, try_divide

from reelscore.functions.dates import release_year
from reelscore.functions.text import title_key
from reelscore.operators.joins import lookup_join
from reelscore.plans.relations import explode_genres_with_overall, explode_title_credits
from reelscore.sources.inputs import DataDir, read_tables


def summarize_careers(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute each composer's distinct album and movie counts, active years, mean rating and most frequent genre.

    Every album and movie has one title, so distinct counts per title sum to distinct counts per
    composer. This avoids a many-to-many join between movies and albums.
    """
    credits = (
        explode_title_credits(documents)
        .groupBy("title_lower", "composer")
        .agg(count("*").alias("albums"))
    )
    movie_stats = (
        explode_genres_with_overall(movies.withColumn("year", release_year()))
        .groupBy(title_key("title"), "genre_id")
        .agg(
            count("*").alias("movies"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("vote_average").alias("ratings"),
            count("vote_average").alias("rated"),
        )
    )
    career_stats = struct(
        F.sum("albums").alias("album_count"),
        F.sum("movies").alias("movie_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        try_divide(F.sum("ratings"), F.sum("rated")).alias("avg_rating"),
    )
    composer_titles = lookup_join(
        credits, movie_stats, "title_lower", salt_by="composer"
    )
    per_genre = composer_titles.groupBy("composer", "genre_id").agg(
        career_stats.alias("career")
    )
    return (
        per_genre.groupBy("composer")
        .agg(
            expr("max(IF(genre_id IS NULL, career, NULL)) AS overall"),
            expr(
                "min_by(genre_id, struct(genre_id IS NULL, -career.movie_count, genre_id)) AS main_genre_id"
            ),
        )
        .select("composer", "overall.*", "main_genre_id")
    )


def composer_careers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each composer's film work: albums, movies, active years, average rating and main genre."""
    return summarize_careers(*read_tables(spark, data_dir, "movies", "soundtracks_raw"))
