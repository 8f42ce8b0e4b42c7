"""Weighted PageRank on a graph of teams."""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, monotonically_increasing_id

from reelscore.operators.graph.teams import explode_memberships, weighted_degrees
from reelscore.operators.joins import ROWS_PER_SALT, lookup_join
from reelscore.scratch import checkpoint, stage

STEPS_PER_CHECKPOINT = 4


def pagerank(
    teams: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each non-isolated ``member`` with its PageRank ``score``.

    The scores sum to 1, and each has a relative error of at most ``tolerance``. The graph is undirected, so
    Chebyshev acceleration applies and needs less than a third of the steps of plain power iteration. It runs
    until the error bound is guaranteed rather than for a fixed number of steps.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            f"need 0 < damping < 1 and a positive tolerance, got {damping} and {tolerance}"
        )
    # Every step shuffles the memberships, so use numeric ids instead of names while iterating.
    # Salt the memberships of high-degree members once here; every step replicates their score to each salt.
    num_salts = ceil(col("teams") / ROWS_PER_SALT)
    members = stage(
        weighted_degrees(teams).withColumns(
            {"id": monotonically_increasing_id(), "parts": num_salts}
        )
    )
    indexed_teams = checkpoint(
        teams.filter("size(members) > 1").withColumn(
            "team", monotonically_increasing_id()
        )
    )
    memberships = lookup_join(
        explode_memberships(indexed_teams), members, "member", salt_by="team"
    )
    memberships = stage(
        memberships.selectExpr(
            "team", "weight", "id", "pmod(xxhash64(team), parts) AS part"
        )
    )

    num_members = max(members.count(), 1)
    teleport = (1 - damping) / num_members
    state = members.withColumns(
        {"score": lit(1 / num_members), "previous": lit(1 / num_members)}
    )
    momentum = 1.0
    for step in itertools.count(1):
        state = _power_iteration_step(memberships, state, teleport, damping).selectExpr(
            *("id", "strength", "parts", "update"),
            f"{momentum}D * (update - previous) + previous AS score",
            "score AS previous",
        )
        momentum = 1 / (1 - damping**2 * (0.5 if step == 1 else momentum / 4))
        if step % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
            max_residual = tolerance * _residual_per_error(
                col("update"), teleport, damping
            )
            if state.filter(expr("abs(update - previous)") > max_residual).isEmpty():
                return members.join(state, "id").selectExpr("member", "update AS score")


def _power_iteration_step(
    memberships: DataFrame, state: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one power iteration: from each of its teams, a member receives the other members' contributions."""
    contribution = expr("weight * score / strength")
    received = F.sum(contribution).over(Window.partitionBy("team")) - contribution
    return (
        memberships.join(
            state.withColumn("part", expr("explode(sequence(0L, parts - 1))")),
            ["id", "part"],
        )
        .withColumn("received", received)
        .groupBy("id", "strength", "parts", "score", "previous")
        .agg((teleport + damping * F.sum("received")).alias("update"))
    )


def _residual_per_error(score: Column, teleport: float, damping: float) -> Column:
    """Return the allowed residual (a score's distance from its update) per unit of relative error in the result.

    Residuals proportional to the teleport probability cause errors in the same proportion to the scores.
    Residuals proportional to the scores are amplified by the mean length of the random walks that end at
    a member, which is bounded by ``walk_length``. The error budget is split equally between the two.
    """
    walk_length = 1 + 1 / (1 - damping) + math.log(teleport) / math.log(damping)
    return (teleport + score / walk_length) / 2
