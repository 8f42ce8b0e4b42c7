"""Views of the join between movies and soundtracks, across all genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from reelscore.functions.dates import release_year
from reelscore.functions.text import title_key
from reelscore.operators.fitting import fit_linear_regression
from reelscore.operators.joins import lookup_join
from reelscore.operators.ranking import first_per_group, top_k_per_group
from reelscore.plans.genres.soundtracks import with_track_counts
from reelscore.plans.genres.top_movies import MIN_VOTES, RESULT_SIZE
from reelscore.plans.matching.pairs import build_link_table
from reelscore.plans.popularity.correlations import with_popularity_summary
from reelscore.plans.relations import read_movies_and_soundtracks, with_score
from reelscore.sources.inputs import DataDir


def title_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every movie with its soundtracks, if any, without writing the link table."""
    return build_link_table(*read_movies_and_soundtracks(spark, data_dir))


def matched_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List all movie-soundtrack pairs that match on lower-cased title."""
    return (
        title_links(spark, data_dir)
        .filter("album_id IS NOT NULL")
        .select("movie_id", "album_id", "Total_Tracks")
    )


def matched_soundtracks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the soundtracks whose title matches at least one movie, once each."""
    movies, soundtracks = read_movies_and_soundtracks(spark, data_dir)
    keyed_soundtracks = soundtracks.select(
        "album_id", "Movie_Title", title_key("Movie_Title")
    )
    movie_titles = movies.select(title_key("title")).distinct()
    return lookup_join(
        keyed_soundtracks, movie_titles, "title_lower", "left_semi", salt_by="album_id"
    ).drop("title_lower")


def overall_track_average(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the unrounded mean track count over all pairs, or null if there are none."""
    joined = with_track_counts(*read_movies_and_soundtracks(spark, data_dir))
    return joined.selectExpr(
        "coalesce(sum(pairs), 0) AS pair_count",
        "try_divide(sum(tracks), sum(pairs)) AS avg_tracks",
    )


def overall_top_movies(
    spark: SparkSession,
    data_dir: DataDir,
    min_votes: int = MIN_VOTES,
    result_size: int = RESULT_SIZE,
) -> DataFrame:
    """Rank the top-rated movies with a soundtrack score and more than ``min_votes`` votes, deduplicated by title."""
    scored = with_score(*read_movies_and_soundtracks(spark, data_dir))
    eligible = scored.filter(
        (col("vote_count") > min_votes) & isnotnull("score") & isnotnull("vote_average")
    )
    order_by = [desc("vote_average"), "movie_id"]
    top_movies = top_k_per_group(
        first_per_group(eligible, ["title"], order_by), [], order_by, result_size
    )
    return top_movies.select("rank", "movie_id", "title", "vote_average", "score")


def yearly_spreads(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the sample standard deviations of rating and soundtrack popularity over each year's pairs."""
    stddev_exprs = ("x_stddev AS rating_stddev", "y_stddev AS popularity_stddev")
    return _fit_by_year(spark, data_dir).selectExpr(
        "release_year", "pair_count", *stddev_exprs
    )


def yearly_correlations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the correlation between rating and soundtrack popularity over each year's pairs."""
    return _fit_by_year(spark, data_dir).select(
        "release_year", "pair_count", "correlation"
    )


def yearly_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a linear regression of soundtrack popularity on rating over each year's pairs."""
    return _fit_by_year(spark, data_dir).select(
        "release_year", "pair_count", "slope", "intercept"
    )


def _fit_by_year(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    joined = with_popularity_summary(
        *read_movies_and_soundtracks(spark, data_dir)
    ).withColumn("release_year", release_year())
    return fit_linear_regression(
        joined, ["release_year"], "vote_average", "popularities"
    )
