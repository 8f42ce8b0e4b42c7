"""Join movies to soundtracks on lowercased title and handle the join key collisions caused by remakes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelscore.functions.dates import album_year, release_year
from reelscore.functions.text import title_key
from reelscore.operators.joins import salted_left_join
from reelscore.plans.relations import join_by_title, read_movies_and_soundtracks
from reelscore.plans.stores import read_current_soundtracks, read_current_table
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_tables
from reelscore.sources.tables import Warehouse


def build_link_table(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Left join movies to soundtracks on lowercased title. Unmatched movies appear once, with null album columns."""
    left = movies.select("movie_id", "title", "vote_average", title_key("title"))
    right = soundtracks.select(
        "album_id", "Soundtrack_Popularity", "Total_Tracks", title_key("Movie_Title")
    )
    joined = salted_left_join(left, right, "title_lower", "movie_id", "album_id")
    return joined.select(
        "movie_id",
        "album_id",
        "title",
        "vote_average",
        "Soundtrack_Popularity",
        "Total_Tracks",
    )


def find_title_collisions(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Return the titles that produce more than one joined row. ``year_count`` distinguishes remakes from duplicates."""
    movie_keys = movies.select(
        title_key("title"), lit(True).alias("is_movie"), release_year().alias("year")
    )
    soundtrack_keys = soundtracks.select(
        title_key("Movie_Title"), lit(False).alias("is_movie")
    )
    title_counts = checkpoint(
        movie_keys.unionByName(soundtrack_keys, allowMissingColumns=True)
        .filter("title_lower IS NOT NULL")
        .groupBy("title_lower")
        .agg(
            expr("count_if(is_movie) AS movie_count"),
            expr("count_if(NOT is_movie) AS soundtrack_count"),
            expr("count_if(is_movie) * count_if(NOT is_movie) AS pair_count"),
            expr("bigint(size(collect_set(year))) AS year_count"),
        )
        .filter("pair_count > 0")
    )
    total_pairs = title_counts.agg(expr("sum(double(pair_count))")).scalar()
    return title_counts.filter("pair_count > 1").withColumn(
        "pair_share", col("pair_count") / total_pairs
    )


def find_nearest_soundtracks(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each matched movie's closest soundtrack by release year. Null gaps rank last; ties go to the lowest ID.

    Only the lowest album ID per title and year can be selected, so pre-aggregating limits each movie to one
    candidate per calendar year, regardless of how many albums share its title.
    """
    candidates = (
        documents.groupBy(
            title_key("movie_title"),
            album_year("album_info.release_date").alias("year"),
        )
        .agg(F.min("album_id").alias("id"))
        .groupBy("title_lower")
        .agg(expr("sort_array(collect_list(struct(id, year))) AS albums"))
        .select("title_lower", "albums.id", "albums.year")
    )
    movies_with_year = movies.select(
        "movie_id", "title", release_year().alias("movie_year")
    )
    return (
        join_by_title(movies_with_year, candidates)
        .withColumn(
            "distances",
            expr("transform(year, album_year -> abs(album_year - movie_year))"),
        )
        .withColumn(
            "best",
            expr(
                "int(coalesce(array_position(distances, array_min(distances)), 1)) - 1"
            ),
        )
        .selectExpr(
            "movie_id", "id[best] AS album_id", "movie_year", "year[best] AS album_year"
        )
        .withColumn("year_gap", expr("album_year - movie_year"))
    )


def movie_soundtrack_pairs(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the link table that maps every movie to all soundtracks with a matching title."""
    warehouse = Warehouse(spark, out_dir)
    links = build_link_table(
        read_current_table(warehouse, data_dir, "movies"),
        read_current_soundtracks(warehouse, data_dir),
    )
    return warehouse.snapshot("movie_soundtrack_pairs").write(links)


def title_collisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the titles that cause fan-out in the title join, with each title's share of the joined rows."""
    return find_title_collisions(*read_movies_and_soundtracks(spark, data_dir))


def nearest_year_soundtrack(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Disambiguate remakes by matching each movie to the same-titled soundtrack with the closest release year."""
    return find_nearest_soundtracks(
        *read_tables(spark, data_dir, "movies", "soundtracks_raw")
    )
