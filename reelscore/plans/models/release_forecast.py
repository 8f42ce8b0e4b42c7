"""Forecasts of yearly release counts per genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelscore.plans.genres.timeline import aggregate_yearly_totals
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table

LAST_KNOWN_YEAR = 2019
HORIZON = 5
# Growth is measured between the last two windows of this many years.
WINDOW_YEARS = 5
# Pseudo-count of movies added to each genre, assumed to grow at the overall rate.
SHRINKAGE = 200


def forecast_releases(
    movies: DataFrame, last_known_year: int = LAST_KNOWN_YEAR, horizon: int = HORIZON
) -> DataFrame:
    """Return forecast and actual release counts per genre for the ``horizon`` years after ``last_known_year``.

    Each genre's recent yearly mean is extrapolated at its recent growth rate. Rates are noisy for small genres,
    so they are shrunk towards the overall rate. Later years are used only for ``actual_count``.
    """
    counts = checkpoint(
        aggregate_yearly_totals(movies).select(
            "genre_id", "release_year", "movie_count"
        )
    )
    history = counts.withColumn("age", last_known_year - col("release_year")).filter(
        "age >= 0"
    )
    window_totals = history.groupBy("genre_id").agg(
        expr(f"sum(IF(age DIV {WINDOW_YEARS} = 0, movie_count, 0)) AS recent"),
        expr(f"sum(IF(age DIV {WINDOW_YEARS} = 1, movie_count, 0)) AS earlier"),
    )
    overall_growth = window_totals.selectExpr(
        f"(sum(recent) + {WINDOW_YEARS}) / (sum(earlier) + {WINDOW_YEARS})"
    ).scalar()
    growth = (col("recent") + SHRINKAGE * overall_growth) / (col("earlier") + SHRINKAGE)
    # Extrapolate from the midpoint of the recent window, where its mean is centred.
    windows_ahead = f"(ahead + ({WINDOW_YEARS} - 1) / 2) / {WINDOW_YEARS}"
    forecasts = (
        window_totals.withColumn("growth", growth)
        .withColumn("ahead", expr(f"explode(sequence(1, {horizon:d}, 1))"))
        .selectExpr(
            "genre_id",
            f"{last_known_year:d} + ahead AS release_year",
            f"recent / {WINDOW_YEARS} * pow(growth, {windows_ahead}) AS forecast_count",
        )
    )
    with_actuals = forecasts.join(counts, ["genre_id", "release_year"], "left")
    return with_actuals.selectExpr(
        "genre_id",
        "release_year",
        "coalesce(movie_count, 0) AS actual_count",
        "forecast_count",
    )


def forecast_genre_releases(
    spark: SparkSession,
    data_dir: DataDir,
    last_known_year: int = LAST_KNOWN_YEAR,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each genre's yearly release count, alongside the actual count."""
    return forecast_releases(
        read_table(spark, data_dir, "movies"), last_known_year, horizon
    )
