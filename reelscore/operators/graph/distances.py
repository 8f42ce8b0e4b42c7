"""Breadth-first search on a graph of teams."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelscore.operators.graph.teams import explode_memberships
from reelscore.operators.joins import lookup_join, prefilter_by_keys
from reelscore.scratch import checkpoint, stage

LEVELS_PER_TABLE = 16


def shortest_path_lengths(teams: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every ``member`` reachable from ``sources``, at any depth, with its distance in ``hops``.

    ``via`` is the predecessor: the lowest neighbour that is one hop closer, or null for a source. While the
    frontier is small, as in the first levels and along a long tail, the teams are scanned without a shuffle.
    """
    teams = stage(teams.filter("size(members) > 1").select("team", "weight", "members"))
    frontier = stage(
        sources.selectExpr("member", "0 AS hops", "IF(false, member, NULL) AS via")
    )
    prev_frontier = visited = frontier
    for hops in itertools.count(1):
        # The graph is undirected, so any neighbour that was already visited is in one of the last two levels.
        candidates = (
            _expand_frontier(teams, frontier)
            .withColumn("hops", lit(hops))
            .unionByName(frontier)
            .unionByName(prev_frontier)
        )
        min_hops = candidates.groupBy("member").agg(
            F.min("hops").alias("hops"), F.min("via").alias("via")
        )
        prev_frontier = frontier
        frontier = checkpoint(min_hops.filter(col("hops") == hops))
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if hops % LEVELS_PER_TABLE == 0:
            visited, prev_frontier, frontier = map(
                stage, (visited, prev_frontier, frontier)
            )


def _expand_frontier(teams: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return every ``member`` of the teams that contain a frontier member, with the lowest such member as ``via``."""
    memberships = lookup_join(
        prefilter_by_keys(explode_memberships(teams), frontier, "member"),
        frontier,
        "member",
        salt_by="team",
    )
    predecessors = memberships.groupBy("team").agg(F.min("member").alias("via"))
    return (
        prefilter_by_keys(teams, memberships, "team")
        .join(predecessors, "team")
        .selectExpr("explode(members) AS member", "via")
    )
