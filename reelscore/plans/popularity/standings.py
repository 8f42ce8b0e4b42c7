"""Rank-based comparison of movie and soundtrack popularity within each genre, robust to outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from reelscore.operators.fitting import fit_linear_regression, single
from reelscore.operators.joins import lookup_join
from reelscore.operators.ordered import compute_value_ranks
from reelscore.operators.ranking import top_k_per_group
from reelscore.plans.relations import (
    explode_genres,
    read_movies_and_soundtracks,
    with_score,
)
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir

MEASURES = ("popularity", "score")


def compute_genre_ranks(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Rank the movies that have both measures within each genre, returning one row per movie and genre.

    For each measure, ``<measure>_below`` counts the strictly lower values and ``<measure>_equal`` the
    ties, including the row itself. ``genre_size`` is the number of ranked movies in the genre.
    """
    scored = with_score(movies, soundtracks).filter(
        "score IS NOT NULL AND popularity IS NOT NULL"
    )
    movie_genres = explode_genres(
        checkpoint(scored.select("movie_id", "title", "genre_ids", *MEASURES))
    )
    values = movie_genres.unpivot("genre_id", list(MEASURES), "measure", "value")
    value_ranks = compute_value_ranks(values, ["measure", "genre_id"], "value")
    for measure in MEASURES:
        ranks = value_ranks.filter(col("measure") == measure).selectExpr(
            "genre_id",
            f"CAST(value AS {dict(movie_genres.dtypes)[measure]}) AS {measure}",
            f"rows_before AS {measure}_below",
            f"rows AS {measure}_equal",
            "rows_total AS genre_size",
        )
        movie_genres = lookup_join(
            movie_genres.drop("genre_size"),
            ranks,
            ["genre_id", measure],
            salt_by="movie_id",
        )
    return movie_genres


def compute_rank_correlations(genre_ranks: DataFrame) -> DataFrame:
    """Compute Spearman's rank correlation per genre, assigning tied values their average rank."""
    x, y = (
        expr(f"{measure}_below + ({measure}_equal + 1) / 2") for measure in MEASURES
    )
    fit = fit_linear_regression(genre_ranks, ["genre_id"], x, single(y))
    return fit.selectExpr(
        "genre_id", "pair_count AS movie_count", "correlation AS spearman"
    )


def find_largest_rank_gaps(genre_ranks: DataFrame, movie_count: int = 20) -> DataFrame:
    """Return each genre's top movies by soundtrack rank minus movie rank; ``gap`` is normalized by genre size."""
    rank_gaps = genre_ranks.withColumn("lead", expr("score_below - popularity_below"))
    ranked = top_k_per_group(
        rank_gaps, ["genre_id"], [desc("lead"), "movie_id"], movie_count
    )
    return ranked.selectExpr(
        "genre_id", "rank", "movie_id", "title", *MEASURES, "lead / genre_size AS gap"
    )


def genre_rank_correlation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the rank correlation between movie and soundtrack popularity for each genre."""
    return compute_rank_correlations(
        compute_genre_ranks(*read_movies_and_soundtracks(spark, data_dir))
    )


def popularity_gap(
    spark: SparkSession, data_dir: DataDir, movie_count: int = 20
) -> DataFrame:
    """Find the movies in each genre whose soundtrack ranks furthest above the movie in popularity."""
    return find_largest_rank_gaps(
        compute_genre_ranks(*read_movies_and_soundtracks(spark, data_dir)), movie_count
    )
