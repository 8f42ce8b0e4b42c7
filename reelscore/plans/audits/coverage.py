"""Movie coverage at each pipeline stage, from search to a complete soundtrack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reelscore.functions.dates import decade, release_year
from reelscore.functions.text import search_query, title_key
from reelscore.plans.relations import IS_COMPLETE, explode_genres, read_soundtracks
from reelscore.sources.inputs import DataDir, read_tables


def coverage_funnel(
    movies: DataFrame,
    search_results: DataFrame,
    hits: DataFrame,
    soundtracks: DataFrame,
) -> DataFrame:
    """Count the movies that reached each stage, per genre and decade. Stages are counted independently."""
    search_flags = (
        search_results.selectExpr("query", "false AS logged")
        .unionByName(
            hits.select(search_query("search_term"), lit(True).alias("logged"))
        )
        .groupBy("query")
        .agg(
            expr("bool_or(NOT logged) AS has_results"),
            expr("bool_or(logged) AS has_hit"),
        )
    )
    completeness = soundtracks.groupBy(title_key("Movie_Title")).agg(
        expr(f"bool_or({IS_COMPLETE}) AS has_complete")
    )
    # Pre-aggregate to avoid join skew: even the most common title has only one row per genre and decade.
    by_genre = explode_genres(
        movies.select("title", "genre_ids", decade(release_year()).alias("decade"))
    )
    titles = (
        by_genre.groupBy("title", "genre_id", "decade")
        .count()
        .select("*", title_key("title"), search_query("title"))
    )
    stages = {
        "movie_count": "true",
        "with_results": "has_results",
        "with_hit": "has_hit",
        "with_soundtrack": "has_complete IS NOT NULL",
        "with_complete": "has_complete",
    }
    return (
        titles.join(completeness, "title_lower", "left")
        .join(search_flags, "query", "left")
        .groupBy("genre_id", "decade")
        .agg(
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in stages.items()
            )
        )
        .withColumn("coverage", expr("with_soundtrack / movie_count"))
    )


def soundtrack_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how many movies reach each stage from search to a complete soundtrack, per genre and decade."""
    tables = read_tables(spark, data_dir, "movies", "search_results", "movie_albums")
    return coverage_funnel(*tables, read_soundtracks(spark, data_dir))
