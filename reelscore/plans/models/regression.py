"""Multiple linear regression of soundtrack popularity on movie rating, votes, popularity and year."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, count, covar_pop, expr

from reelscore.functions.dates import release_year
from reelscore.plans.relations import read_movies_and_soundtracks, with_score
from reelscore.sources.inputs import DataDir

TERMS = {
    "rating": "vote_average",
    "log_votes": "log1p(vote_count)",
    "log_popularity": "log1p(popularity)",
    "year": "year - 2000",
}
# Terms are considered collinear if their correlation matrix has an eigenvalue below this threshold.
MIN_EIGENVALUE = 1e-10

_RESULT_SCHEMA = pa.schema(
    {
        "term": "string",
        "coefficient": "double",
        "movie_count": "int64",
        "r_squared": "double",
    }
)


def regress_scores(movies: DataFrame, soundtracks: DataFrame) -> DataFrame:
    """Return each term's least-squares ``coefficient``, or no rows if the fit is not unique or the score is constant.

    A single aggregation computes the means and covariances of the terms and the score, which are sufficient
    to solve the normal equations on the driver.
    """
    valid_movies = with_score(movies, soundtracks).filter(
        "vote_count >= 0 AND popularity >= 0"
    )
    observations = valid_movies.withColumn("year", release_year()).selectExpr(
        *(f"double({sql_expr}) AS {term}" for term, sql_expr in TERMS.items()),
        "double(score) AS score",
    )
    columns = observations.columns
    moments = observations.dropna().agg(
        count("*").alias("movie_count"),
        array(*(expr(f"min({name}) < max({name})") for name in columns)).alias(
            "varies"
        ),
        array(*map(avg, columns)).alias("means"),
        array(
            *(array(*(covar_pop(*sorted((a, b))) for b in columns)) for a in columns)
        ).alias("covariances"),
    )
    return movies.sparkSession.createDataFrame(
        pa.Table.from_pylist(_solve_least_squares(moments.first()), _RESULT_SCHEMA)
    )


def popularity_regression(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Regress soundtrack popularity on movie rating, votes, popularity and year using ordinary least squares."""
    return regress_scores(*read_movies_and_soundtracks(spark, data_dir))


def _solve_least_squares(moments: Row) -> list[dict]:
    if not all(moments.varies):
        return []
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances / np.outer(stddevs, stddevs)
    corr_xx = correlations[:-1, :-1]
    corr_xy = correlations[:-1, -1]
    if np.linalg.eigvalsh(corr_xx).min() < MIN_EIGENVALUE:
        return []
    standardized_coefs = np.linalg.solve(corr_xx, corr_xy)
    slopes = standardized_coefs * stddevs[-1] / stddevs[:-1]
    coefficients = {
        "intercept": means[-1] - slopes @ means[:-1],
        **dict(zip(TERMS, slopes, strict=True)),
    }
    fit_stats = {
        "movie_count": moments.movie_count,
        "r_squared": standardized_coefs @ corr_xy,
    }
    return [
        {"term": term, "coefficient": value, **fit_stats}
        for term, value in coefficients.items()
    ]
