"""Views of the movie table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, to_json
from pyspark.sql.types import AtomicType

from reelscore.functions.dates import (
    decade,
    parse_release_date,
    release_year,
    released_between,
)
from reelscore.functions.text import SEARCH_SUFFIX, search_query, title_key
from reelscore.operators.ordered import add_row_number
from reelscore.operators.ranking import first_per_group
from reelscore.plans.genres.stats import summary_mean_columns
from reelscore.plans.ingest.search import (
    DEFAULT_START_DATE,
    DEFAULT_END_DATE,
    get_search_terms,
)
from reelscore.sources.inputs import DataDir, read_collection, read_table, table_path


def collection_rows(
    spark: SparkSession, data_dir: DataDir, table: str = "movies"
) -> DataFrame:
    """Return a raw collection with its inferred schema and nested columns serialized as JSON."""
    df = read_collection(spark, "parquet", table_path(data_dir, table))
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    return df.withColumns({name: to_json(name) for name in nested_columns})


def releases_in_range(
    spark: SparkSession,
    data_dir: DataDir,
    start: str = DEFAULT_START_DATE,
    end: str = DEFAULT_END_DATE,
) -> DataFrame:
    """List the title and date of releases in a date range, using predicate pushdown and column pruning."""
    return (
        read_table(spark, data_dir, "movies")
        .filter(released_between(start, end))
        .select("title", "release_date")
    )


def releases_per_date(
    spark: SparkSession,
    data_dir: DataDir,
    start: str = DEFAULT_START_DATE,
    end: str = DEFAULT_END_DATE,
) -> DataFrame:
    """Count movies per release date string in a range, including malformed dates."""
    in_range = read_table(spark, data_dir, "movies").filter(
        released_between(start, end)
    )
    return in_range.groupBy("release_date").agg(count("*").alias("movie_count"))


def dated_movies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the movies included in timelines: those with a non-null release date, even an empty string."""
    return (
        read_table(spark, data_dir, "movies")
        .filter("release_date IS NOT NULL")
        .select("movie_id", "release_date")
    )


def searchable_movies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the movies that can be searched: those with a non-empty title."""
    return get_search_terms(read_table(spark, data_dir, "movies"))


def search_queries(
    spark: SparkSession, data_dir: DataDir, suffix: str = SEARCH_SUFFIX
) -> DataFrame:
    """Return the search query for each searchable movie."""
    return searchable_movies(spark, data_dir).select(
        "movie_id", search_query("search_term", suffix)
    )


def title_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the join key used to match each movie to its soundtracks."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", "title", title_key("title")
    )


def parsed_release_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each raw release date alongside its parsed value."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", "release_date", parse_release_date().alias("released")
    )


def release_years(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each movie's release year as used in aggregations."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", "title", release_year().alias("release_year")
    )


def release_decades(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each movie's release year and decade as used in aggregations."""
    return release_years(spark, data_dir).withColumn("decade", decade("release_year"))


def bare_release_years(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cast each release date to a number, or null if non-numeric, to identify year-only dates."""
    movies = read_table(spark, data_dir, "movies")
    return movies.selectExpr(
        "movie_id", "release_date", "try_cast(release_date AS double) AS bare_year"
    )


def movies_in_release_order(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign row numbers to all movies, ordered by year and then title, with nulls first."""
    return add_row_number(
        release_years(spark, data_dir),
        ["release_year", "title", "movie_id"],
        "position",
    )


def best_movie_per_title(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate movies by exact title, keeping the highest-rated one."""
    movies = read_table(spark, data_dir, "movies").select(
        "title", "movie_id", "vote_average"
    )
    return first_per_group(movies, ["title"], [desc("vote_average"), "movie_id"])


def overall_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute summary statistics over all movies, as a baseline for the per-genre statistics."""
    return read_table(spark, data_dir, "movies").agg(
        *summary_mean_columns(), count("*").alias("Total_Movie_Counts")
    )


def yearly_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute summary statistics per release year, across all genres."""
    by_year = read_table(spark, data_dir, "movies").groupBy(
        release_year().alias("release_year")
    )
    return by_year.agg(*summary_mean_columns(), count("*").alias("Total_Movie_Counts"))
