"""Summary statistics per genre."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from reelscore.plans.genres.names import get_listed_genre_ids
from reelscore.plans.relations import explode_genres
from reelscore.sources.inputs import DataDir, read_tables


def summary_mean_columns() -> list[Column]:
    """Return aggregate expressions for the unweighted movie means. Nulls are ignored per column."""
    return [
        avg("vote_average").alias("Movie_Avg_Rating"),
        avg("vote_count").alias("Movie_Avg_VoteCount"),
        avg("popularity").alias("Movie_Avg_Popularity"),
    ]


def summarize_genres(
    movies: DataFrame, genres: DataFrame, genre_id: int | None = None
) -> DataFrame:
    """Compute the means and movie count (0 if none) per listed or referenced genre, or for any given ``genre_id``."""
    genre_movies = explode_genres(movies, genre_id).withColumn("is_movie", lit(True))
    requested_ids = get_listed_genre_ids(genres)
    if genre_id is not None:
        requested_ids = movies.sparkSession.range(1, numPartitions=1).select(
            lit(genre_id).alias("genre_id")
        )
    combined = genre_movies.unionByName(requested_ids, allowMissingColumns=True)
    return combined.groupBy("genre_id").agg(
        *summary_mean_columns(), count("is_movie").alias("Total_Movie_Counts")
    )


def genre_stats(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Return each genre's average rating, vote count and popularity, and its number of movies."""
    return summarize_genres(*read_tables(spark, data_dir, "movies", "genres"), genre_id)
