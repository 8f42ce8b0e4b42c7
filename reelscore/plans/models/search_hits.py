"""Binary classifier, trained on human labels, for whether a search hit is the movie's soundtrack."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from reelscore.functions.albums import VARIOUS_ARTISTS
from reelscore.functions.text import words
from reelscore.operators.joins import lookup_join
from reelscore.plans.models.training import (
    held_out,
    report_model_metrics,
    save_and_reload,
    with_prior_examples,
)
from reelscore.plans.relations import with_album_id
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_tables
from reelscore.sources.tables import Warehouse

MODEL_NAME = "hit_classifier"
# SQL expression for each model feature. Null values are imputed with 0.
FEATURES = {
    "title_words_in_name": "try_divide(size(array_intersect(title_words, name_words)), size(title_words))",
    "name_words_in_title": "try_divide(size(array_intersect(title_words, name_words)), size(name_words))",
    "spelled_alike": "levenshtein(lower(search_term), lower(trim(substring_index(raw_data.name, '(', 1))), 2) >= 0",
    "name_holds_title": "contains(lower(raw_data.name), nullif(lower(trim(search_term)), ''))",
    "named_as_soundtrack": "arrays_overlap(name_words, array('soundtrack', 'score', 'ost', 'film', 'music'))",
    "named_as_imitation": "arrays_overlap(name_words, array('tribute', 'karaoke', 'cover', 'covers', 'inspired'))",
    "lacks_text": "coalesce(search_term, '') = '' OR coalesce(raw_data.name, '') = ''",
    "various_artists": f"array_contains(raw_data.artists.name, '{VARIOUS_ARTISTS}')",
    "is_compilation": "album_type = 'compilation'",
    "is_single": "album_type = 'single'",
    "log_tracks": "log1p(raw_data.total_tracks)",
    "log_album_hits": "ln(album_hits)",
    "album_popularity": "popularity / 100",
}


def get_consensus_labels(labels: DataFrame) -> DataFrame:
    """Return each labelled hit's consensus ``verdict``, or null if its labels conflict or are all null."""
    return labels.groupBy("seq").agg(
        expr(
            "IF(min(is_soundtrack) = max(is_soundtrack), max(is_soundtrack), NULL) AS verdict"
        )
    )


def extract_hit_features(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each hit's ``seq`` and its ``FEATURES`` columns."""
    keyed_hits = with_album_id(hits)
    albums = keyed_hits.groupBy("album_id").agg(count("*").alias("album_hits"))
    albums = albums.join(
        catalog.selectExpr("id AS album_id", "album_type", "popularity"),
        "album_id",
        "left",
    )
    token_cols = {
        "title_words": words("search_term"),
        "name_words": words("raw_data.name"),
    }
    enriched = lookup_join(
        keyed_hits, albums, "album_id", "left", salt_by="seq"
    ).withColumns(token_cols)
    return enriched.selectExpr(
        "seq", *(f"double({sql_expr}) AS {name}" for name, sql_expr in FEATURES.items())
    )


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on hit features, using ``verdict`` as the label."""
    examples = with_prior_examples(
        train_df.selectExpr(*FEATURES, "double(verdict) AS label", "1D AS weight"),
        0.0,
        1.0,
    )
    estimator = LogisticRegression(
        regParam=0.001, maxIter=30, tol=1e-4, weightCol="weight"
    )
    return estimator.fit(examples.withColumn("features", _feature_vector()))


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add the ``probability`` that each hit is the movie's soundtrack."""
    scored = model.transform(features.withColumn("features", _feature_vector()))
    # Round off floating-point noise that depends on the order in which partitions were summed during training.
    return scored.select(
        *features.columns,
        F.round(vector_to_array("probability")[1], 4).alias("probability"),
    )


def classify_search_hits(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Score every logged hit, and report the ROC AUC on the held-out labels."""
    warehouse = Warehouse(spark, out_dir)
    hits, labels, catalog = read_tables(
        spark, data_dir, "movie_albums", "hit_labels", "album_catalog"
    )
    dataset = extract_hit_features(hits, catalog).join(
        get_consensus_labels(labels), "seq", "left"
    )
    dataset = checkpoint(dataset.select("*", held_out("seq")))
    model = save_and_reload(
        train(dataset.filter("NOT held_out AND verdict IS NOT NULL")),
        warehouse,
        MODEL_NAME,
    )
    scored = score(model, dataset).select("seq", "held_out", "verdict", "probability")

    test_df = scored.filter("held_out AND verdict IS NOT NULL").withColumn(
        "label", col("verdict").cast("double")
    )
    test_count = test_df.count()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(test_df)
        if test_count
        else None
    )
    report_model_metrics(
        warehouse, MODEL_NAME, {"held_out_verdicts": test_count, "area_under_roc": auc}
    )
    return scored


def _feature_vector() -> Column:
    return array_to_vector(array(*(expr(f"coalesce({name}, 0D)") for name in FEATURES)))
