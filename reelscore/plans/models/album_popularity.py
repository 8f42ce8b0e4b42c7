"""Soundtrack popularity prediction from movie features only."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, sqrt

from reelscore.functions.dates import release_year
from reelscore.operators.joins import lookup_join
from reelscore.plans.models.training import (
    held_out,
    report_model_metrics,
    save_and_reload,
    with_prior_examples,
)
from reelscore.plans.relations import genre_set, read_movies_and_soundtracks, with_score
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse

MODEL_NAME = "album_popularity"
LOWEST_SCORE, HIGHEST_SCORE = 0.0, 100.0
# Number of hash buckets for genre features; genres that collide share a coefficient.
GENRE_SLOTS = 256
NUMERIC_FEATURES = {
    "rating": "IF(vote_count = 0, NULL, vote_average)",
    "log_votes": "log1p(vote_count)",
    "log_popularity": "log1p(popularity)",
    "years_since_2000": "year - 2000",
}


def with_features(movies: DataFrame, genre_slots: int) -> DataFrame:
    """Add the ``features`` vector: ``NUMERIC_FEATURES``, their missing-value indicators and the hashed genres."""
    numeric_cols = {}
    for name, sql_expr in NUMERIC_FEATURES.items():
        numeric_cols[f"_{name}"] = expr(f"coalesce(double({sql_expr}), 0)")
        numeric_cols[f"_no_{name}"] = expr(f"double(({sql_expr}) IS NULL)")
    features = movies.select(
        "*", release_year().alias("year"), genre_set()
    ).withColumns(numeric_cols)
    hashed = HashingTF(
        inputCol="genre_set", outputCol="_genres", numFeatures=genre_slots
    ).transform(features)
    assembled = VectorAssembler(
        inputCols=[*numeric_cols, "_genres"], outputCol="features"
    ).transform(hashed)
    return assembled.select(*movies.columns, "features")


def train(train_df: DataFrame, genre_slots: int = GENRE_SLOTS) -> LinearRegressionModel:
    """Fit a ridge regression in one pass. Movies with the same title share a score, so their weights sum to 1."""
    weights = train_df.groupBy("title_lower").agg(expr("1 / count(*) AS weight"))
    examples = lookup_join(
        train_df, weights, "title_lower", salt_by="movie_id"
    ).selectExpr("*", "double(score) AS label")
    examples = with_features(
        with_prior_examples(examples, (LOWEST_SCORE + HIGHEST_SCORE) / 2), genre_slots
    )
    estimator = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    return estimator.fit(checkpoint(examples.select("features", "label", "weight")))


def predict(model: LinearRegressionModel, movies: DataFrame) -> DataFrame:
    """Add ``predicted``, the expected popularity of each movie's soundtrack."""
    clipped = expr(
        f"round(least(greatest(prediction, {LOWEST_SCORE}D), {HIGHEST_SCORE}D), 3)"
    )
    features = with_features(
        movies, genre_slots=model.numFeatures - 2 * len(NUMERIC_FEATURES)
    )
    return model.transform(features).select(*movies.columns, clipped.alias("predicted"))


def predict_album_popularity(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    genre_slots: int = GENRE_SLOTS,
) -> DataFrame:
    """Predict soundtrack popularity for every movie, including those with no soundtrack yet.

    The held-out RMSE is reported alongside a baseline that always predicts the mean training score. If there are
    many genres, increase ``genre_slots``, the number of hash buckets, up to a maximum of 4,000.
    """
    warehouse = Warehouse(spark, out_dir)
    movies = checkpoint(
        with_score(*read_movies_and_soundtracks(spark, data_dir)).select(
            "*", held_out("movie_id")
        )
    )
    train_df = movies.filter("NOT held_out AND score IS NOT NULL")
    predictions = predict(
        save_and_reload(train(train_df, genre_slots), warehouse, MODEL_NAME), movies
    )

    baseline = lit(train_df.agg(avg("score")).first()[0]).cast("double")
    metrics = predictions.filter("held_out AND score IS NOT NULL").agg(
        count("*").alias("held_out_movies"),
        expr("sqrt(avg(pow(score - predicted, 2))) AS rmse"),
        sqrt(avg((col("score") - baseline) ** 2)).alias("baseline_rmse"),
    )
    report_model_metrics(warehouse, MODEL_NAME, metrics.first().asDict())
    return predictions.select("movie_id", "held_out", "score", "predicted")
