"""Community detection on a graph of teams by greedy modularity optimisation (the Louvain local-moving phase)."""

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, xxhash64

from reelscore.operators.graph.teams import explode_memberships
from reelscore.operators.joins import lookup_join
from reelscore.scratch import stage

MIN_IMPROVEMENT = 0.01
# One in this many members is skipped in each iteration, so that neighbours do not swap labels indefinitely.
INACTIVE_ONE_IN = 4


def find_communities(
    teams: DataFrame, min_improvement: float = MIN_IMPROVEMENT
) -> DataFrame:
    """Return each non-isolated ``member`` with its ``strength`` and ``community``, labelled by a team id.

    Members start in the community of the team that contributes most to their strength. In each iteration
    they move to a neighbouring community if that increases modularity, until an iteration gains less than
    ``min_improvement``. Labels only propagate along edges, and all randomness is hash-based, so the result
    is deterministic.
    """
    if min_improvement <= 0:
        raise ValueError(f"min_improvement must be positive, got {min_improvement}")
    memberships = stage(explode_memberships(teams).filter("size > 1"))
    total_strength = memberships.agg(
        expr("double(coalesce(sum(weight * (size - 1)), 1))")
    ).first()[0]
    labels = memberships.groupBy("member").agg(
        expr("sum(weight * (size - 1)) AS strength"),
        expr(
            "max(struct(weight * (size - 1), xxhash64(team), team)).team AS community"
        ),
    )
    best_labels, best_modularity = labels, -math.inf
    for seed in itertools.count():
        moves = stage(_choose_communities(memberships, labels, total_strength, seed))
        modularity = (moves.agg(F.sum("surplus")).first()[0] or 0) / total_strength
        improvement = modularity - best_modularity
        if improvement > 0:
            best_labels = moves.select("member", "strength", "community")
            best_modularity = modularity
        if improvement < min_improvement:
            return best_labels
        label_sql = f"IF(pmod(xxhash64({seed}, member), {INACTIVE_ONE_IN}) = 0, community, preferred) AS community"
        labels = moves.selectExpr("member", "strength", label_sql)


def _choose_communities(
    memberships: DataFrame, labels: DataFrame, total_strength: float, seed: int
) -> DataFrame:
    """Add each member's ``preferred`` community and ``surplus``, its contribution to the current modularity."""
    current = labels.withColumnRenamed("community", "option")
    volumes = current.groupBy("option").agg(F.sum("strength").alias("volume"))
    candidates = lookup_join(
        _community_link_weights(memberships, labels, seed),
        volumes,
        "option",
        salt_by="member",
        hot_in=current,
    )
    gain_sql = f"pull - strength / {total_strength}D * (volume - IF(option = community, strength, 0))"
    return candidates.groupBy("member", "strength", "community").agg(
        expr(f"max(struct({gain_sql}, option)).option AS preferred"),
        expr(
            f"max(IF(option = community, pull - strength / {total_strength}D * volume, NULL)) AS surplus"
        ),
    )


def _community_link_weights(
    memberships: DataFrame, labels: DataFrame, seed: int
) -> DataFrame:
    """Sum the edge weights from each member to its own community and to each candidate community.

    Each team contributes one candidate, its largest community other than the member's own, so there are
    at most two rows per membership.
    """
    team_window = Window.partitionBy("team")
    label_count = count("*").over(Window.partitionBy("team", "community"))
    return (
        lookup_join(memberships, labels, "member", salt_by="team")
        .repartition("team")
        .withColumn(
            "own",
            struct(
                label_count.alias("voices"),
                xxhash64(lit(seed), "community"),
                "community",
            ),
        )
        .withColumn("leader", F.max("own").over(team_window))
        .withColumn(
            "runner_up", F.max(expr("IF(own = leader, NULL, own)")).over(team_window)
        )
        .withColumn("other", expr("IF(own = leader, runner_up, leader)"))
        .selectExpr(
            "*",
            "stack(2, community, own.voices - 1, other.community, other.voices) AS (option, partners)",
        )
        .filter("option IS NOT NULL")
        .groupBy("member", "strength", "community", "option")
        .agg(expr("sum(weight * partners) AS pull"))
    )
