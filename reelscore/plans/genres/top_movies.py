"""Top-rated movies per genre, joined to their soundtracks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    min_by,
    struct,
)

from reelscore.functions.numbers import snap_to_zero
from reelscore.functions.text import title_key
from reelscore.operators.joins import prefilter_by_keys
from reelscore.operators.ranking import top_k_per_group
from reelscore.plans.relations import (
    IS_COMPLETE,
    explode_genres,
    join_by_title,
    read_movies_and_soundtracks,
)
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir

# A movie needs more than MIN_VOTES votes to be a candidate; only the top-rated candidates are shown.
MIN_VOTES = 10_000
POOL_SIZE = 25
RESULT_SIZE = 10

_DISPLAY_FIELDS = (
    "Movie_Title",
    "Soundtrack_Popularity",
    "Total_Tracks",
    "Total_Soundtrack_Duration_ms",
    "Artists",
)


def filter_by_min_votes(
    movies: DataFrame, genre_id: int | None = None, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return each genre's movies with more than ``min_votes`` votes."""
    genre_movies = explode_genres(
        movies.filter(col("vote_count") > min_votes), genre_id
    )
    return genre_movies.select(
        "genre_id", "movie_id", "title", "vote_average", "vote_count"
    )


def build_candidate_pool(
    movies: DataFrame,
    genre_id: int | None = None,
    min_votes: int = MIN_VOTES,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return each genre's top-rated movies above ``min_votes`` with their ``pool_rank``, breaking ties by lowest id."""
    order_by = [desc("vote_average"), "movie_id"]
    return top_k_per_group(
        filter_by_min_votes(movies, genre_id, min_votes),
        ["genre_id"],
        order_by,
        pool_size,
        "pool_rank",
    )


def classify_candidates(
    candidates: DataFrame, soundtracks: DataFrame, result_size: int = RESULT_SIZE
) -> DataFrame:
    """Add each candidate's ``soundtrack_count``, first complete ``soundtrack``, ``rank`` and ``status``.

    The status is ``shown``, ``below_cut`` or the reason the candidate was excluded. Excluded candidates are not
    replaced from outside the pool, so a genre may show fewer than ``result_size`` movies.
    """
    if result_size < 1:
        raise ValueError(f"result_size must be positive, got {result_size}")
    candidates = checkpoint(candidates)
    keyed_soundtracks = soundtracks.select("*", title_key("Movie_Title"))
    soundtracks_by_title = (
        prefilter_by_keys(
            keyed_soundtracks, candidates.select(title_key("title")), "title_lower"
        )
        .groupBy("title_lower")
        .agg(
            count("*").alias("soundtrack_count"),
            min_by(
                struct(*_DISPLAY_FIELDS), expr(f"IF({IS_COMPLETE}, album_id, NULL)")
            ).alias("soundtrack"),
        )
    )
    exclusion_reason = expr("""
        CASE WHEN vote_average IS NULL THEN 'no_rating'
             WHEN soundtrack_count = 0 THEN 'no_soundtrack'
             WHEN soundtrack IS NULL THEN 'incomplete'
             WHEN pool_rank > min(pool_rank) OVER (PARTITION BY genre_id, title) THEN 'repeated_title'
        END""")
    eligible_rank = count_if(isnull("obstacle")).over(
        Window.partitionBy("genre_id").orderBy("pool_rank")
    )
    return (
        join_by_title(candidates, soundtracks_by_title, "left")
        .fillna({"soundtrack_count": 0})
        .repartition("genre_id")
        .withColumn("obstacle", exclusion_reason)
        .withColumn("rank", eligible_rank.cast("int"))
        .withColumn(
            "status",
            expr(
                f"coalesce(obstacle, IF(rank <= {result_size:d}, 'shown', 'below_cut'))"
            ),
        )
    )


def select_top_movies(
    candidates: DataFrame, soundtracks: DataFrame, result_size: int = RESULT_SIZE
) -> DataFrame:
    """Return the candidates with status ``shown``, one per genre and title, with their soundtrack fields."""
    shown = classify_candidates(candidates, soundtracks, result_size).filter(
        "status = 'shown'"
    )
    return shown.select(
        "genre_id", "rank", "vote_average", "vote_count", "soundtrack.*"
    )


def fit_top_movies(top_movies_df: DataFrame) -> DataFrame:
    """Compute the per-genre correlation and linear regression of soundtrack popularity on top movie ratings."""
    x, y = "vote_average", "Soundtrack_Popularity"
    x_varies, y_varies = (f"min({col_name}) < max({col_name})" for col_name in (x, y))
    pearson = (
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )
    formulas = {
        "correlation": f"IF({x_varies} AND {y_varies}, {pearson}, NULL)",
        "slope": f"IF({x_varies}, regr_slope({y}, {x}), NULL)",
        "intercept": f"IF({x_varies}, regr_intercept({y}, {x}), NULL)",
    }
    agg_exprs = (
        snap_to_zero(expr(formula)).alias(name) for name, formula in formulas.items()
    )
    return top_movies_df.groupBy("genre_id").agg(
        count("*").alias("point_count"), *agg_exprs
    )


def top_movies(
    spark: SparkSession,
    data_dir: DataDir,
    genre_id: int | None = None,
    min_votes: int = MIN_VOTES,
    pool_size: int = POOL_SIZE,
    result_size: int = RESULT_SIZE,
) -> DataFrame:
    """List each genre's top-rated movies that have more than ``min_votes`` votes and a complete soundtrack."""
    movies, soundtracks = read_movies_and_soundtracks(spark, data_dir)
    return select_top_movies(
        build_candidate_pool(movies, genre_id, min_votes, pool_size),
        soundtracks,
        result_size,
    )


def top_movie_gaps(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Report why each candidate is included in or excluded from its genre's top movies."""
    movies, soundtracks = read_movies_and_soundtracks(spark, data_dir)
    classified = classify_candidates(
        build_candidate_pool(movies, genre_id), soundtracks
    )
    return classified.select(
        "genre_id", "pool_rank", "movie_id", "title", "soundtrack_count", "status"
    )


def rating_popularity_fit(
    spark: SparkSession, data_dir: DataDir, genre_id: int | None = None
) -> DataFrame:
    """Correlate movie rating and soundtrack popularity over each genre's top movies, and fit a regression line."""
    return fit_top_movies(top_movies(spark, data_dir, genre_id))
