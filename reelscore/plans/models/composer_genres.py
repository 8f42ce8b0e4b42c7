"""Genre recommendations for composers using item-to-item collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, explode, expr

from reelscore.functions.albums import VARIOUS_ARTISTS
from reelscore.functions.text import title_key
from reelscore.operators.joins import lookup_join
from reelscore.operators.ranking import top_k_per_group
from reelscore.plans.models.training import held_out, report_model_metrics
from reelscore.plans.relations import explode_genres, explode_title_credits
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_tables
from reelscore.sources.tables import Warehouse

MODEL_NAME = "composer_genres"
GENRE_COUNT = 3


def build_genre_histories(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each composer's ``known`` genres and the ``hidden`` ones that occur only in their held-out movies."""
    title_genres = (
        explode_genres(movies.select("*", held_out("movie_id")))
        .groupBy(title_key("title"), "genre_id")
        .agg(bool_and("held_out").alias("is_hidden"))
    )
    credits = explode_title_credits(documents, VARIOUS_ARTISTS).distinct()
    composer_genres = (
        lookup_join(credits, title_genres, "title_lower", salt_by="composer")
        .groupBy("composer", "genre_id")
        .agg(bool_and("is_hidden").alias("is_hidden"))
    )
    histories = composer_genres.groupBy("composer").agg(
        expr("sort_array(collect_list(IF(is_hidden, NULL, genre_id))) AS known"),
        expr("collect_list(IF(is_hidden, genre_id, NULL)) AS hidden"),
    )
    return histories.filter("size(known) > 0")


def recommend(histories: DataFrame, genre_count: int = GENRE_COUNT) -> DataFrame:
    """Return the top genres for each composer, excluding their ``known`` ones.

    A candidate's score is the sum of P(candidate | genre) over the known genres (the ``cue`` column), estimated
    from co-occurrence across composers. Each distinct set of known genres is scored only once.
    """
    profiles = histories.groupBy("known").agg(count("*").alias("composers"))
    # The 'anyone' sentinel adds an overall popularity term to every profile, making every genre a candidate.
    source_genres = profiles.withColumn(
        "cue", expr("explode(array_append(CAST(known AS array<string>), 'anyone'))")
    )
    genre_pairs = source_genres.withColumn("genre_id", explode("known"))
    cooccurrences = genre_pairs.groupBy("cue", "genre_id").agg(
        F.sum("composers").alias("both")
    )
    # Use fixed-point values (millionths) so that the sum does not depend on row order.
    scaled_prob = F.round(
        1_000_000 * col("both") / F.max("both").over(Window.partitionBy("cue"))
    )
    scores = (
        lookup_join(source_genres, cooccurrences.withColumn("vote", scaled_prob), "cue")
        .filter("NOT array_contains(known, genre_id)")
        .groupBy("known", "genre_id")
        .agg(F.sum("vote").alias("votes"))
    )
    top_genres = top_k_per_group(
        scores, ["known"], [desc("votes"), "genre_id"], genre_count
    )
    return lookup_join(histories, top_genres, "known", salt_by="composer").select(
        "composer", "rank", "genre_id"
    )


def recommend_composer_genres(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    genre_count: int = GENRE_COUNT,
) -> DataFrame:
    """Recommend new genres to each composer, and report the hit rate on held-out genres."""
    warehouse = Warehouse(spark, out_dir)
    histories = checkpoint(
        build_genre_histories(
            *read_tables(spark, data_dir, "movies", "soundtracks_raw")
        )
    )
    recommendations = warehouse.snapshot(f"{MODEL_NAME}/recommendations").write(
        recommend(histories.drop("hidden"), genre_count)
    )

    test_df = histories.filter("size(hidden) > 0")
    test_count = test_df.count()
    hits = (
        test_df.join(recommendations, "composer")
        .filter("array_contains(hidden, genre_id)")
        .select("composer")
        .distinct()
    )
    hit_rate = hits.count() / test_count if test_count else None
    report_model_metrics(
        warehouse,
        MODEL_NAME,
        {"composers_with_hidden_genre": test_count, "share_found": hit_rate},
    )
    return recommendations
