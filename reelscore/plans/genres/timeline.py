"""Yearly release statistics per genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
)

from reelscore.functions.dates import parse_date_param, release_year
from reelscore.plans.relations import explode_genres
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import AppendLog, Warehouse

# Means are derived from sums and counts because, unlike means, these are additive across incremental loads.
TOTAL_AGGREGATES = {
    "rating_sum": "sum(vote_average)",
    "rating_count": "count(vote_average)",
    "popularity_sum": "sum(popularity)",
    "popularity_count": "count(popularity)",
    "movie_count": "count(*)",
}
LOAD_COLUMNS = ("movie_id", "genre_ids", "release_date", "vote_average", "popularity")


def aggregate_yearly_totals(
    movies: DataFrame, genre_id: int | None = None
) -> DataFrame:
    """Compute ``TOTAL_AGGREGATES`` per genre and year. Null dates are excluded; malformed dates get a null year."""
    dated_movies = movies.filter("release_date IS NOT NULL").withColumn(
        "release_year", release_year()
    )
    agg_exprs = (
        expr(aggregate).alias(name) for name, aggregate in TOTAL_AGGREGATES.items()
    )
    return (
        explode_genres(dated_movies, genre_id)
        .groupBy("genre_id", "release_year")
        .agg(*agg_exprs)
    )


def compute_yearly_means(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the timeline of yearly means from the output of ``aggregate_yearly_totals``."""
    return totals.selectExpr(
        "genre_id",
        "release_year",
        "try_divide(rating_sum, rating_count) AS Movie_Avg_Rating",
        "try_divide(popularity_sum, popularity_count) AS Movie_Avg_Popularity",
        "movie_count AS Total_Movie_Counts",
        *extra_cols,
    )


def build_chart_series(timeline: DataFrame) -> DataFrame:
    """Drop timeline rows with nulls and unpivot the rest into ``metric`` and ``value``, one metric per chart series."""
    complete_years = timeline.dropna().selectExpr(
        "genre_id",
        "release_year AS Year",
        "Movie_Avg_Rating AS avg_rating",
        "Movie_Avg_Popularity AS avg_popularity",
        "double(Total_Movie_Counts) AS movie_count",
    )
    return complete_years.unpivot(["genre_id", "Year"], None, "metric", "value")


def smooth_timeline(totals: DataFrame) -> DataFrame:
    """Fill each genre's year gaps and add the year-over-year change, running total and five-year rolling rating."""
    # Window partitions stay small: one row per calendar year, regardless of the number of movies.
    year_window = Window.partitionBy("genre_id").orderBy("release_year")
    five_year_window = year_window.rowsBetween(-4, 0)
    fill_end_year = coalesce(lead("release_year").over(year_window) - 1, "release_year")
    gap_filled = (
        totals.filter("release_year IS NOT NULL")
        .withColumn("until", fill_end_year)
        .withColumn("year", explode(sequence("release_year", "until")))
        .selectExpr(
            "genre_id",
            "year AS release_year",
            *(
                f"IF(year = release_year, {name}, 0) AS {name}"
                for name in TOTAL_AGGREGATES
            ),
        )
    )
    return gap_filled.select(
        "genre_id",
        "release_year",
        "movie_count",
        (col("movie_count") - lag("movie_count").over(year_window)).alias(
            "count_change"
        ),
        F.sum("movie_count").over(year_window).alias("running_count"),
        try_divide(
            F.sum("rating_sum").over(five_year_window),
            F.sum("rating_count").over(five_year_window),
        ).alias("rating_5y"),
    )


def find_unmerged_movies(movies: DataFrame, load_log: AppendLog) -> DataFrame:
    """Return the movies whose id is not in ``load_log``, regardless of fetch time.

    The anti join reads only ids. New ids tend to be the highest, so filtering on their minimum skips older files.
    """
    if not load_log.exists():
        return movies
    new_ids = checkpoint(
        movies.select("movie_id").join(load_log.read(), "movie_id", "left_anti")
    )
    return movies.filter(
        col("movie_id") >= new_ids.agg(F.min("movie_id")).first()[0]
    ).join(new_ids, "movie_id")


def merge_incremental_load(
    warehouse: Warehouse, movies: DataFrame, skip_empty: bool = True
) -> DataFrame:
    """Merge new movies into the stored totals, and return the updated totals.

    Each load is written to ``timeline_loads`` first, and version n of ``timeline_totals`` is version n - 1 plus load n.
    Each movie is therefore counted exactly once, even if loads overlap or a run is interrupted.
    """
    load_log = warehouse.log("timeline_loads")
    totals_table = warehouse.snapshot("timeline_totals")
    new_movies = find_unmerged_movies(movies.select(*LOAD_COLUMNS), load_log)
    if not (skip_empty and load_log.exists() and new_movies.isEmpty()):
        load_log.append(new_movies)
    for commit in load_log.commits()[totals_table.next_number() :]:
        totals = aggregate_yearly_totals(load_log.read(commit)).withColumn(
            "added_movies", col("movie_count")
        )
        if commit.number:
            combined = totals.unionByName(
                totals_table.read().withColumn("added_movies", lit(0))
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in (*TOTAL_AGGREGATES, "added_movies")
            )
            totals = combined.groupBy("genre_id", "release_year").agg(*sum_exprs)
        totals_table.write(totals, commit.number)
    return totals_table.read()


def genre_timeline(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Return the average rating, average popularity and number of releases per genre and year."""
    timeline = compute_yearly_means(
        aggregate_yearly_totals(read_table(spark, data_dir, "movies"), genre_id)
    )
    return timeline.orderBy("genre_id", "release_year")


def timeline_series(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Convert each genre's timeline into three chart series without missing values."""
    return build_chart_series(
        compute_yearly_means(
            aggregate_yearly_totals(read_table(spark, data_dir, "movies"), genre_id)
        )
    )


def timeline_trend(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Fill the missing years in each genre's timeline and add trend metrics."""
    return smooth_timeline(
        aggregate_yearly_totals(read_table(spark, data_dir, "movies"), genre_id)
    )


def refresh_genre_timeline(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    cutoff: str = "2025-02-01",
) -> DataFrame:
    """Build the initial timeline from movies fetched before the ``cutoff`` UTC date, then merge the rest incrementally.

    Later runs with the same output directory keep the stored timeline, regardless of ``cutoff``, and merge only the
    movies added since. ``added_movies`` counts the movies in the latest incremental load.
    """
    before_cutoff = expr(
        f"fetched_at < TIMESTAMP '{parse_date_param(cutoff)}T00:00:00Z'"
    )
    movies = read_table(spark, data_dir, "movies")
    warehouse = Warehouse(spark, out_dir)
    load_count = warehouse.log("timeline_loads").next_number()
    if not load_count:
        merge_incremental_load(warehouse, movies.filter(before_cutoff))
    return compute_yearly_means(
        merge_incremental_load(warehouse, movies, skip_empty=load_count > 1),
        "added_movies",
    )
