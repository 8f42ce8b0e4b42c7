"""Audits for search hits that are shared between titles or have drifted from the current search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, startswith

from reelscore.functions.albums import owner_title
from reelscore.functions.text import search_query, title_key
from reelscore.operators.graph.components import connected_components
from reelscore.operators.joins import lookup_join
from reelscore.plans.relations import with_album_id
from reelscore.sources.inputs import DataDir, read_table, read_tables


def find_albums_with_multiple_titles(hits: DataFrame) -> DataFrame:
    """Return albums matched by at least two distinct titles. The earliest hit determines the owning title."""
    per_title = (
        with_album_id(hits)
        .filter("album_id IS NOT NULL")
        .groupBy("album_id", title_key("search_term"))
        .agg(
            expr("min(struct(seq, search_term, raw_data.name)) AS owner"),
            count("*").alias("hits"),
        )
    )
    albums = per_title.groupBy("album_id").agg(
        F.min("owner").alias("owner"),
        expr("count_if(title_lower != '') AS title_count"),
        F.sum("hits").alias("hit_count"),
    )
    return albums.filter("title_count >= 2").select(
        "album_id",
        col("owner.name").alias("album_name"),
        col("owner.seq").alias("owner_seq"),
        owner_title("owner.search_term").alias("owner_title"),
        "title_count",
        "hit_count",
    )


def detect_hit_drift(hits: DataFrame, search_results: DataFrame) -> DataFrame:
    """Compare each term's latest logged album with the current top result and classify the drift in ``status``."""
    latest_hits = (
        hits.filter("raw_data.id IS NOT NULL AND search_term IS NOT NULL")
        .groupBy("search_term")
        .agg(max_by("raw_data.id", "seq").alias("logged_album_id"))
        .select("*", search_query("search_term"))
    )
    ranks = (
        search_results.filter("album.id IS NOT NULL")
        .groupBy("query", "album.id")
        .agg(F.min("rank").alias("rank"))
    )
    # Union the logged terms back in so that terms with no search results still form a group.
    compared = (
        lookup_join(ranks, latest_hits, "query", salt_by="id")
        .unionByName(latest_hits, allowMissingColumns=True)
        .groupBy("search_term", "logged_album_id")
        .agg(
            expr(
                "min_by(id, IF(id IS NULL, NULL, struct(rank, id))) AS current_album_id"
            ),
            expr("min(IF(id = logged_album_id, rank, NULL)) AS logged_album_rank"),
        )
    )
    status = expr("""
        CASE WHEN current_album_id IS NULL THEN 'no_results'
             WHEN current_album_id = logged_album_id THEN 'same'
             WHEN logged_album_rank IS NOT NULL THEN 'demoted'
             ELSE 'replaced'
        END""")
    return compared.withColumn("status", status)


def find_title_album_components(hits: DataFrame) -> DataFrame:
    """Label each album with the lowest album id in its connected component of albums and lowercased titles."""
    # The prefix prevents collisions between album and title nodes, and makes albums sort before titles.
    edges = hits.filter("raw_data.id IS NOT NULL AND search_term != ''").selectExpr(
        "'a' || raw_data.id AS source", "'t' || lower(search_term) AS target"
    )
    nodes = connected_components(edges).withColumn(
        "is_album", startswith("node", lit("a"))
    )
    component_sizes = nodes.groupBy("component").agg(
        expr("substr(min(node), 2) AS component_id"),
        expr("count_if(is_album) AS album_count"),
        expr("count_if(NOT is_album) AS title_count"),
    )
    albums = lookup_join(
        nodes.filter("is_album"), component_sizes, "component", salt_by="node"
    )
    return albums.selectExpr(
        "substr(node, 2) AS album_id", "component_id", "album_count", "title_count"
    )


def shared_albums(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find albums matched by multiple titles, and the single title each album is assigned to."""
    return find_albums_with_multiple_titles(read_table(spark, data_dir, "movie_albums"))


def search_hit_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each title's latest logged album with the current ranking to find titles that need a new search."""
    return detect_hit_drift(
        *read_tables(spark, data_dir, "movie_albums", "search_results")
    )


def title_album_components(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group albums and titles linked by shared hits into connected components that can be reviewed together."""
    return find_title_album_components(read_table(spark, data_dir, "movie_albums"))
