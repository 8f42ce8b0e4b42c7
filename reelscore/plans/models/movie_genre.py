"""Naive Bayes classification of a movie's genre from the words in its title.

The model is stored as a table of word-genre pairs, so its vocabulary is not limited by one machine's memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, explode, expr, lit, size

from reelscore.functions.text import words
from reelscore.operators.joins import broadcast_if_small, lookup_join
from reelscore.plans.models.training import held_out, report_model_metrics
from reelscore.plans.relations import explode_genres, genre_set
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import Warehouse

MODEL_NAME = "movie_genre"
# Pseudo-count added to each word, distributed across genres in proportion to their priors.
SMOOTHING = 5.0
# Evidence is stored as fixed-point integers (millionths) so that its sum does not depend on row order.
EVIDENCE_SCALE = 1_000_000


def train(movies: DataFrame) -> DataFrame:
    """Return the log-scale ``evidence`` and genre ``prior`` for each observed (``word``, ``genre_id``) pair.

    Every genre also has a row with a null word and zero evidence.
    """
    examples = explode_genres(movies)
    priors = checkpoint(
        examples.groupBy("genre_id").agg(
            (count("*") / max(examples.count(), 1)).alias("share")
        )
    )
    word_counts = (
        explode_genres(movies.withColumn("word", explode(words("title"))))
        .groupBy("word", "genre_id")
        .count()
    )
    stats = lookup_join(
        word_counts, broadcast_if_small(priors), "genre_id"
    ).unionByName(priors, allowMissingColumns=True)
    log_exprs = {
        "prior": "ln(share)",
        "evidence": f"log1p(coalesce(count, 0) / ({SMOOTHING} * share))",
    }
    scaled_exprs = (
        f"bigint(round({log_expr} * {EVIDENCE_SCALE})) AS {name}"
        for name, log_expr in log_exprs.items()
    )
    return stats.selectExpr("word", "genre_id", *scaled_exprs)


def predict(model: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``predicted_genre_id``, the genre with the highest prior plus evidence, breaking ties by lowest id.

    A genre with no evidence from a title's words can only be predicted if it is the majority class. Each movie is
    therefore scored against just that class and the genres observed with its words, however many genres exist.
    """
    majority_class = (
        model.filter("word IS NULL").orderBy(desc("prior"), "genre_id").first()
    )
    if majority_class is None:
        return movies.withColumn("predicted_genre_id", lit(None).cast("int"))

    title_words = movies.select("movie_id", explode(words("title")).alias("word"))
    best_genres = (
        lookup_join(title_words, model, "word", salt_by="movie_id")
        .repartition("movie_id")
        .groupBy("movie_id", "genre_id")
        .agg(expr("-(max(prior) + sum(evidence)) AS doubt"))
        .groupBy("movie_id")
        .agg(expr("min(struct(doubt, genre_id)) AS best"))
    )
    fallback = f"struct({-majority_class.prior}L AS doubt, {majority_class.genre_id} AS genre_id)"
    scored = movies.join(best_genres, "movie_id", "left")
    return scored.withColumn(
        "predicted_genre_id", expr(f"least(best, {fallback}).genre_id")
    ).drop("best")


def predict_movie_genre(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict a genre for every movie, and report accuracy on the held-out set."""
    warehouse = Warehouse(spark, out_dir)
    movies = read_table(spark, data_dir, "movies").select(
        "movie_id",
        "title",
        "genre_ids",
        (size(genre_set()) > 0).alias("has_genre"),
        held_out("movie_id"),
    )
    model = warehouse.snapshot(f"{MODEL_NAME}/model").write(
        train(movies.filter("NOT held_out"))
    )
    predictions = checkpoint(predict(model, movies).drop("title"))
    metrics = predictions.filter("held_out AND has_genre").selectExpr(
        "count(*) AS held_out_movies",
        "try_divide(count_if(array_contains(genre_ids, predicted_genre_id)), count(*)) AS share_right",
    )
    report_model_metrics(warehouse, MODEL_NAME, metrics.first().asDict())
    return predictions.drop("genre_ids")
