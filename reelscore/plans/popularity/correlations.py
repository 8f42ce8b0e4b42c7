"""Correlations over all movie-soundtrack pairs, computed from per-title summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelscore.functions.text import title_key
from reelscore.operators.fitting import fit_linear_regression, summary_stats
from reelscore.plans.relations import (
    explode_genres,
    join_by_title,
    read_movies_and_soundtracks,
)
from reelscore.sources.inputs import DataDir

MOVIE_METRICS = ("vote_average", "vote_count", "popularity")
SOUNDTRACK_METRICS = (
    "Soundtrack_Popularity",
    "Total_Tracks",
    "Total_Soundtrack_Duration_ms",
)


def with_popularity_summary(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Return the movies that have soundtracks, with soundtrack popularity statistics in ``popularities``."""
    summary = summary_stats("Soundtrack_Popularity").alias("popularities")
    return join_by_title(
        movies, soundtracks.groupBy(title_key("Movie_Title")).agg(summary)
    )


def fit_all_pairs(
    movies: DataFrame, soundtracks: DataFrame, genre_id: int | None = None
) -> DataFrame:
    """Regress soundtrack popularity on rating per genre, including their standard deviations and correlation."""
    genre_movies = explode_genres(
        with_popularity_summary(movies, soundtracks), genre_id
    )
    fit = fit_linear_regression(
        genre_movies, ["genre_id"], "vote_average", "popularities"
    )
    return fit.withColumnsRenamed(
        {"x_stddev": "rating_stddev", "y_stddev": "popularity_stddev"}
    )


def correlate_metrics(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Return one correlation per movie metric and soundtrack metric, over the pairs where both are non-null."""
    keys = ["movie_metric", "soundtrack_metric"]
    metric_pairs = [(x, y) for x in MOVIE_METRICS for y in SOUNDTRACK_METRICS]
    summaries = (summary_stats(name).alias(name) for name in SOUNDTRACK_METRICS)
    joined = join_by_title(
        movies, soundtracks.groupBy(title_key("Movie_Title")).agg(*summaries)
    )

    stack_args = ", ".join(f"'{x}', '{y}', double({x}), {y}" for x, y in metric_pairs)
    unpivoted = joined.select(
        expr(f"stack({len(metric_pairs)}, {stack_args})").alias(*keys, "x", "y")
    )
    values_sql = ", ".join(f"('{x}', '{y}')" for x, y in metric_pairs)
    metric_pairs_df = movies.sparkSession.sql(f"VALUES {values_sql}").toDF(*keys)
    stats = metric_pairs_df.join(
        fit_linear_regression(unpivoted, keys, "x", "y"), keys, "left"
    )
    return stats.selectExpr(
        *keys, "coalesce(pair_count, 0) AS pair_count", "correlation"
    )


def genre_fit_all_pairs(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Regress soundtrack popularity on movie rating over all pairs in each genre, not just its top movies."""
    return fit_all_pairs(*read_movies_and_soundtracks(spark, data_dir), genre_id)


def metric_correlations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate every movie metric with every soundtrack metric over all pairs."""
    return correlate_metrics(*read_movies_and_soundtracks(spark, data_dir))
