"""The artist collaboration graph, in which an edge connects two artists credited on the same album."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, sort_array

from reelscore.functions.albums import VARIOUS_ARTISTS, distinct_names
from reelscore.operators.graph.communities import find_communities
from reelscore.operators.graph.distances import shortest_path_lengths
from reelscore.operators.graph.pagerank import pagerank
from reelscore.operators.graph.teams import (
    explode_memberships,
    partner_counts,
    find_edges_by_min_weight,
)
from reelscore.operators.joins import lookup_join
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, read_table


def build_artist_teams(catalog: DataFrame) -> DataFrame:
    """Build one team (hyperedge) per distinct set of credited artists, weighted by its album count."""
    members = sort_array(distinct_names("artists.name", VARIOUS_ARTISTS)).alias(
        "members"
    )
    teams = catalog.groupBy(members).agg(
        F.min("id").alias("team"),
        count("*").alias("weight"),
        F.sum("popularity").alias("popularity_sum"),
        count("popularity").alias("popularity_count"),
    )
    return checkpoint(teams.filter("size(members) > 0"))


def find_collaboration_pairs(teams: DataFrame, min_albums: int = 2) -> DataFrame:
    """Return artist pairs that share at least ``min_albums`` albums, with the Jaccard similarity of their albums."""
    edges = find_edges_by_min_weight(
        teams, min_albums, ["popularity_sum", "popularity_count"]
    )
    album_counts = explode_memberships(teams).groupBy("member").agg(F.sum("weight"))
    for endpoint in ("member", "partner"):
        edges = lookup_join(
            edges, album_counts.toDF(endpoint, f"{endpoint}_albums"), endpoint
        )
    return edges.selectExpr(
        "member AS artist_a",
        "partner AS artist_b",
        "weight AS shared_albums",
        "weight / (member_albums + partner_albums - weight) AS jaccard",
        "try_divide(popularity_sum, popularity_count) AS avg_popularity",
    )


def compute_artist_pagerank(teams: DataFrame) -> DataFrame:
    """Compute the degree and weighted PageRank of each artist with at least one collaborator."""
    return (
        partner_counts(teams)
        .join(pagerank(teams), "member")
        .withColumnRenamed("member", "artist")
    )


def compute_hub_distances(teams: DataFrame) -> DataFrame:
    """Compute each artist's ``hops`` from the highest-degree artist (null if unreachable) and predecessor ``via``."""
    artists = explode_memberships(teams).select("member").distinct()
    hub_candidates = partner_counts(teams).unionByName(
        artists.withColumn("partner_count", lit(0))
    )
    hub = hub_candidates.orderBy(desc("partner_count"), "member").limit(1)
    return artists.join(
        shortest_path_lengths(teams, hub), "member", "left"
    ).withColumnRenamed("member", "artist")


def detect_artist_communities(teams: DataFrame) -> DataFrame:
    """Assign each artist with a collaborator to a community, named after its first member in sort order."""
    labels = find_communities(teams)
    communities = labels.groupBy("community").agg(
        F.min("member").alias("name"), count("*").alias("community_size")
    )
    members = lookup_join(labels, communities, "community", salt_by="member")
    return members.selectExpr(
        "member AS artist",
        "strength AS link_weight",
        "name AS community",
        "community_size",
    )


def composer_collaborations(
    spark: SparkSession, data_dir: DataDir, min_albums: int = 2
) -> DataFrame:
    """Find artist pairs that repeatedly share albums, and measure the strength of each collaboration."""
    return find_collaboration_pairs(
        build_artist_teams(read_table(spark, data_dir, "album_catalog")), min_albums
    )


def composer_pagerank(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank artists by their PageRank in the collaboration graph."""
    return compute_artist_pagerank(
        build_artist_teams(read_table(spark, data_dir, "album_catalog"))
    )


def composer_distance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the shortest path length from the highest-degree artist to every other artist."""
    return compute_hub_distances(
        build_artist_teams(read_table(spark, data_dir, "album_catalog"))
    )


def composer_communities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect communities of artists who mostly collaborate with each other."""
    return detect_artist_communities(
        build_artist_teams(read_table(spark, data_dir, "album_catalog"))
    )
