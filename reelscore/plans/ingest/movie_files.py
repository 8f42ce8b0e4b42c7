"""Load the movie and genre collections from directories of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, when

from reelscore.functions.dates import release_year
from reelscore.operators.joins import broadcast_if_small, lookup_join
from reelscore.plans.genres.names import get_listed_genre_ids
from reelscore.plans.relations import genre_set
from reelscore.scratch import stage
from reelscore.sources import schemas
from reelscore.sources.jsonlines import read_json_lines
from reelscore.sources.tables import Warehouse

# Data quality issues and the SQL conditions that detect them, in reporting order.
QUALITY_CHECKS = {
    "no_title": "coalesce(title, '') = ''",
    "no_date": "coalesce(release_date, '') = ''",
    "bad_date": "release_date != '' AND release_year IS NULL",
    "no_genre": "size(genre_set) = 0",
    "unknown_genre": "has_unknown_genre",
    "no_rating": "vote_average IS NULL OR vote_count IS NULL",
}


def flag_quality_issues(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``release_year`` and ``problems``, a comma-separated list of failed checks (empty for valid movies)."""
    prepared = movies.withColumns(
        {"release_year": release_year(), "genre_set": genre_set()}
    )
    # Validate distinct genre sets rather than individual movies, since there are far fewer of them.
    exploded_genres = (
        prepared.select("genre_set")
        .distinct()
        .withColumn("genre_id", explode("genre_set"))
    )
    unknown_genres = exploded_genres.join(
        get_listed_genre_ids(genres), "genre_id", "left_anti"
    )
    invalid_sets = unknown_genres.selectExpr(
        "genre_set", "true AS has_unknown_genre"
    ).distinct()
    problems = concat_ws(
        ",",
        *(when(expr(condition), name) for name, condition in QUALITY_CHECKS.items())
    )
    checked = lookup_join(
        prepared, broadcast_if_small(invalid_sets), "genre_set", "left"
    )
    return checked.select(*movies.columns, problems.alias("problems"), "release_year")


def load_movie_files(
    spark: SparkSession, movies_dir: str, genres_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load movies from JSON Lines, flag data quality issues, and write a table partitioned by release year.

    Flagged movies are not dropped. Corrupt records are written to ``unreadable_lines``. Downstream jobs that use
    the same output directory read the loaded movies and genres.
    """
    warehouse = Warehouse(spark, out_dir)
    raw_movies = stage(read_json_lines(spark, movies_dir, schemas.MOVIES))
    raw_genres = read_json_lines(spark, genres_dir, schemas.GENRES)
    warehouse.publish(
        genres=_get_valid_records(raw_genres),
        unreadable_lines=_get_corrupt_records(raw_movies, "movies").unionByName(
            _get_corrupt_records(raw_genres, "genres")
        ),
    )
    flagged = flag_quality_issues(
        _get_valid_records(raw_movies), _get_valid_records(raw_genres)
    )
    # Rebalance to avoid small files while still splitting skewed years across several tasks.
    table = warehouse.snapshot("movies", partition_by=["release_year"])
    return table.write(flagged.hint("rebalance", "release_year"))


def _get_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("unreadable_line IS NULL").drop("unreadable_line")


def _get_corrupt_records(records: DataFrame, collection: str) -> DataFrame:
    return records.filter("unreadable_line IS NOT NULL").select(
        lit(collection).alias("collection"), col("unreadable_line").alias("line")
    )
