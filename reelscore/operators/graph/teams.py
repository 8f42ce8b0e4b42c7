"""A weighted graph represented by its cliques, without materialising the full edge list.

``teams`` has a unique ``team`` id, an array of distinct ``members`` and a ``weight``. Each pair of members
in a team shares an edge of that weight, and weights are summed across teams. A team of n members represents
n(n-1)/2 edges, so the algorithms in this package aggregate messages per team instead of per edge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, size, struct

from reelscore.operators.joins import lookup_join, salted_left_join
from reelscore.operators.partitioning import repartition_by_keys
from reelscore.scratch import checkpoint

# Teams up to this size are expanded into edges, which produces at most this many rows per membership.
SMALL_TEAM_SIZE = 16


def explode_memberships(teams: DataFrame) -> DataFrame:
    """Return one row per ``team`` and ``member``, with the team's ``weight`` and ``size``."""
    return teams.selectExpr(
        "team", "weight", "size(members) AS size", "explode(members) AS member"
    )


def weighted_degrees(teams: DataFrame) -> DataFrame:
    """Return each non-isolated ``member`` with its weighted degree (``strength``) and its number of ``teams``."""
    memberships = explode_memberships(teams).filter("size > 1")
    return memberships.groupBy("member").agg(
        expr("sum(weight * (size - 1)) AS strength"), count("*").alias("teams")
    )


def partner_counts(
    teams: DataFrame, small_team_size: int = SMALL_TEAM_SIZE
) -> DataFrame:
    """Return each non-isolated ``member`` with its exact number of distinct neighbours, ``partner_count``.

    Partners in a member's largest team are counted from the team's size; only those outside it are enumerated.
    """
    large_teams = teams.filter(size("members") > small_team_size)
    member_groups, group_teams = _group_by_membership(large_teams)
    home_members = explode_memberships(large_teams).selectExpr(
        "team AS home", "member AS partner"
    )

    other_teams = group_teams.filter("team != home")
    non_home_partners = _expand_partners(
        other_teams.select("home", "team").distinct(), large_teams
    ).join(home_members, ["home", "partner"], "left_anti")
    join_key = struct("home", "team").alias("visit")
    non_home_partners = checkpoint(non_home_partners.select(join_key, "partner"))
    group_partners = salted_left_join(
        other_teams.select(join_key, "circle"),
        non_home_partners,
        "visit",
        "circle",
        "partner",
    )
    group_partners = checkpoint(
        group_partners.select("circle", "partner").dropna().distinct()
    )

    small_edges = (
        _small_team_edges(teams, small_team_size).select("member", "partner").distinct()
    )
    small_only_edges = (
        lookup_join(small_edges, member_groups, "member", "left")
        .join(group_partners, ["circle", "partner"], "left_anti")
        .join(home_members, ["home", "partner"], "left_anti")
    )
    large_counts = lookup_join(
        member_groups,
        group_partners.groupBy("circle").count(),
        "circle",
        "left",
        salt_by="member",
    )
    partial_counts = small_only_edges.selectExpr(
        "member", "1L AS partners"
    ).unionByName(
        large_counts.selectExpr(
            "member", "home_size - 1 + coalesce(count, 0) AS partners"
        )
    )
    return partial_counts.groupBy("member").agg(
        F.sum("partners").alias("partner_count")
    )


def find_edges_by_min_weight(
    teams: DataFrame,
    min_weight: int,
    measures: Sequence[str] = (),
    small_team_size: int = SMALL_TEAM_SIZE,
) -> DataFrame:
    """Return the edges of at least ``min_weight``, as ``member`` < ``partner``, with ``measures`` summed over teams.

    If the weight of a member's largest team is below ``min_weight``, every qualifying partner must share another
    team with the member. Candidates then come from those other teams only, and the largest is added by a lookup.
    """
    sum_cols = ["weight", *measures]
    large_teams = teams.filter(size("members") > small_team_size)
    member_groups, group_teams = _group_by_membership(large_teams)
    low_weight_teams = large_teams.filter(col("weight") < min_weight)
    low_weight_members = low_weight_teams.selectExpr(
        "team AS home", "explode(members) AS partner", *sum_cols
    )

    def sum_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_cols))

    def add_sums(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
        joined = df.join(
            other.select(*keys, struct(*sum_cols).alias("more")), list(keys), "left"
        )
        sums = {
            name: expr(f"coalesce({name}, 0) + coalesce(more.{name}, 0)")
            for name in sum_cols
        }
        return joined.withColumns(sums).drop("more")

    teams_to_expand = group_teams.filter(
        f"team != home OR home_weight >= {min_weight:d}"
    ).select("circle", "home", "team")
    group_edges = checkpoint(
        sum_by(
            _expand_partners(teams_to_expand, large_teams), "circle", "home", "partner"
        )
    )
    strong_group_edges = add_sums(
        group_edges, low_weight_members, "home", "partner"
    ).filter(col("weight") >= min_weight)
    strong_group_edges = checkpoint(strong_group_edges.select("circle", "partner"))
    large_team_pairs = salted_left_join(
        strong_group_edges,
        member_groups.select("circle", "member"),
        "circle",
        "partner",
        "member",
    )
    pairs = _small_team_edges(teams, small_team_size).unionByName(
        large_team_pairs.drop("circle"), allowMissingColumns=True
    )
    candidates = lookup_join(
        sum_by(pairs.filter("member < partner"), "member", "partner"),
        member_groups,
        "member",
        "left",
    )
    edges = add_sums(
        add_sums(candidates, group_edges, "circle", "partner"),
        low_weight_members,
        "home",
        "partner",
    )
    return edges.select("member", "partner", *sum_cols).filter(
        col("weight") >= min_weight
    )


def _small_team_edges(teams: DataFrame, small_team_size: int) -> DataFrame:
    small_teams = teams.filter(size("members").between(2, small_team_size))
    edges = small_teams.withColumn("member", explode("members")).withColumn(
        "partner", explode("members")
    )
    return edges.filter("member != partner").drop("members")


def _group_by_membership(large_teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each member's group (``circle``) and largest team (``home``), and every ``team`` of each group.

    A group consists of the members of exactly the same large teams and is keyed by a 128-bit fingerprint of
    those teams. Its members have the same partners in them, so the partners are enumerated once per group.
    """
    memberships = explode_memberships(large_teams)
    fingerprint = expr(
        "struct(bit_xor(xxhash64(0, team)), bit_xor(xxhash64(1, team))) AS circle"
    )
    largest_team = expr(
        "max(struct(size AS home_size, team AS home, weight AS home_weight)) AS largest"
    )
    member_groups = checkpoint(
        memberships.groupBy("member")
        .agg(fingerprint, largest_team)
        .select("member", "circle", "largest.*")
    )
    group_teams = lookup_join(
        memberships, member_groups, "member", salt_by="team"
    ).select("circle", "home", "home_weight", "team")
    return member_groups, checkpoint(group_teams.distinct())


def _expand_partners(df: DataFrame, large_teams: DataFrame) -> DataFrame:
    """Explode each row of ``df`` into one row per ``partner`` in its ``team``, with the team's measures."""
    joined = repartition_by_keys(df.join(large_teams, "team"), *df.columns)
    return joined.withColumn("partner", explode("members")).drop("members")
