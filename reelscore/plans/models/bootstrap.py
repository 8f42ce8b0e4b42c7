"""Poisson bootstrap confidence intervals for the slope of soundtrack popularity on rating."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, percentile

from reelscore.operators.fitting import fit_linear_regression, summary_stats
from reelscore.operators.joins import lookup_join
from reelscore.operators.partitioning import repartition_by_keys
from reelscore.plans.relations import (
    explode_genres,
    read_movies_and_soundtracks,
    with_score,
)
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir

RESAMPLES = 1000
CELLS_PER_SHARD = 2000


def compute_slope_intervals(
    movies: DataFrame, soundtracks: DataFrame, resamples: int = RESAMPLES
) -> DataFrame:
    """Return each genre's full-sample ``slope`` with the 2.5th and 97.5th percentiles of its bootstrap slopes.

    Each movie gets a Poisson(1) weight per resample, which needs no coordination between tasks. The n movies
    with the same rating and score are aggregated into one cell with a Poisson(n) weight, so the cost scales
    with the number of distinct points rather than the number of movies.
    """
    points = explode_genres(
        with_score(movies, soundtracks).dropna(subset=["vote_average", "score"])
    )
    cells = checkpoint(
        points.groupBy("genre_id", "vote_average", "score").agg(
            summary_stats("score").alias("scores")
        )
    )
    fit = fit_linear_regression(cells, ["genre_id"], "vote_average", "scores").where(
        "slope IS NOT NULL"
    )

    slope_sql = """
        IF(min(x_min) < max(x_max),
           try_divide(sum(n) * sum(xy) - sum(x) * sum(y), sum(n) * sum(xx) - sum(x) * sum(x)),
           NULL)"""
    intervals = (
        _compute_resampled_sums(cells, resamples)
        .groupBy("genre_id", "resample")
        .agg(expr(slope_sql).alias("resampled"))
        .groupBy("genre_id")
        .agg(percentile("resampled", [0.025, 0.975]).alias("bounds"))
    )
    return fit.join(intervals, "genre_id").selectExpr(
        "genre_id",
        "pair_count AS movie_count",
        "slope",
        "bounds[0] AS slope_low",
        "bounds[1] AS slope_high",
    )


def bootstrap_genre_slope(
    spark: SparkSession, data_dir: DataDir, resamples: int = RESAMPLES
) -> DataFrame:
    """Estimate a 95% confidence interval for each genre's change in soundtrack popularity per rating point."""
    return compute_slope_intervals(
        *read_movies_and_soundtracks(spark, data_dir), resamples
    )


def _compute_resampled_sums(cells: DataFrame, resamples: int) -> DataFrame:
    """Compute partial regression sums for every resample, sharding each genre to fit in task memory."""
    genre_stats = cells.groupBy("genre_id").agg(
        ceil(count("*") / CELLS_PER_SHARD).alias("shards"),
        F.min("vote_average").alias("origin"),
    )
    sharded = lookup_join(cells, genre_stats, "genre_id").selectExpr(
        "genre_id",
        "pmod(xxhash64(vote_average, score), shards) AS shard",
        "vote_average - origin AS x",
        "double(score) AS y",
        "scores.count AS movies",
    )

    def resample_shard(key: tuple[int, int], shard: pd.DataFrame) -> pd.DataFrame:
        # Sort the cells and seed by shard key so that sampling is deterministic across runs and task retries.
        shard = shard.sort_values(["x", "y"])
        x = shard["x"].to_numpy()
        y = shard["y"].to_numpy()
        rng = np.random.default_rng([int(part) % 2**64 for part in key])
        weights = rng.poisson(
            shard["movies"].to_numpy(), (resamples, len(shard))
        ).astype(float)
        terms = {"n": np.ones_like(x), "x": x, "y": y, "xx": x * x, "xy": x * y}
        return pd.DataFrame(
            {
                "genre_id": key[0],
                "resample": np.arange(resamples),
                **{name: weights @ term for name, term in terms.items()},
                "x_min": np.where(weights > 0, x, np.inf).min(axis=1),
                "x_max": np.where(weights > 0, x, -np.inf).max(axis=1),
            }
        )

    stat_fields = ", ".join(
        f"{name} double" for name in ("n", "x", "y", "xx", "xy", "x_min", "x_max")
    )
    schema = f"genre_id int, resample int, {stat_fields}"
    return (
        repartition_by_keys(sharded, "genre_id", "shard")
        .groupBy("genre_id", "shard")
        .applyInPandas(resample_shard, schema)
    )
