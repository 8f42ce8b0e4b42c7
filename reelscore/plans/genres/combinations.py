"""Frequent itemset mining over movie genres."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, explode, expr, product, size

from reelscore.plans.relations import genre_set
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table


def find_frequent_combinations(movies: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the sets of two or more genres with support of at least ``1 / one_in`` among movies with a genre.

    Movies are first aggregated by distinct genre set. Combinations are then extended one genre at a time,
    pruning infrequent ones at each level (Apriori), so a long genre list is never expanded into all its
    subsets. ``lift`` is the ratio of a combination's support to its expected support if genres were independent.
    """
    genre_sets = checkpoint(
        movies.groupBy(genre_set())
        .agg(
            *map(
                expr,
                [
                    "count(*) AS movies",
                    "sum(vote_average) AS ratings",
                    "count(vote_average) AS rated",
                ],
            )
        )
        .filter("size(genre_set) > 0")
    )
    total_movies, max_set_size = (
        genre_sets.agg(F.sum("movies"), F.max(size("genre_set"))).fillna(0).first()
    )

    levels = []
    prefixes = genre_sets.withColumnRenamed("genre_set", "rest").withColumn(
        "ids", array().cast("array<int>")
    )
    while not levels or (len(levels) < max_set_size and not levels[-1].isEmpty()):
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (position, id)"
        ).selectExpr(
            "array_append(ids, id) AS ids",
            "slice(rest, position + 2, size(rest)) AS rest",
            *("movies", "ratings", "rated"),
        )
        candidate_stats = candidates.groupBy("ids").agg(
            F.sum("movies").alias("movie_count"),
            expr("try_divide(sum(ratings), sum(rated)) AS avg_rating"),
        )
        levels.append(
            checkpoint(
                candidate_stats.filter(col("movie_count") * one_in >= total_movies)
            )
        )
        prefixes = candidates.join(levels[-1], "ids", "left_semi")

    support = col("movie_count") / total_movies
    genre_support = levels[0].select(
        expr("ids[0] AS id"), support.alias("member_share")
    )
    return (
        reduce(DataFrame.unionByName, levels)
        .filter("size(ids) > 1")
        .withColumn("id", explode("ids"))
        .join(genre_support, "id")
        .groupBy("ids", "movie_count", "avg_rating")
        .agg(product("member_share").alias("by_chance"))
        .select(
            array_join(col("ids").cast("array<string>"), ",").alias("combination"),
            size("ids").alias("genre_count"),
            "movie_count",
            (support / col("by_chance")).alias("lift"),
            "avg_rating",
        )
    )


def genre_combinations(
    spark: SparkSession, data_dir: DataDir, one_in: int = 1000
) -> DataFrame:
    """Find frequent genre combinations, with their lift and average rating."""
    return find_frequent_combinations(read_table(spark, data_dir, "movies"), one_in)
