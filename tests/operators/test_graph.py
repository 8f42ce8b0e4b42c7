import random

import pytest

from reelscore.operators.graph import teams as teams_module
from reelscore.operators.graph.communities import find_communities
from reelscore.operators.graph.components import connected_components
from reelscore.operators.graph.distances import shortest_path_lengths
from reelscore.operators.graph.pagerank import pagerank
from reelscore.operators.graph.teams import partner_counts, find_edges_by_min_weight
from reelscore.scratch import checkpoint
from tests import brute_force
from tests.support import assert_same_rows, make_df, to_sorted_rows


def make_teams_df(spark, weighted_teams):
    rows = [
        (f"t{i}", members, weight) for i, (members, weight) in enumerate(weighted_teams)
    ]
    return make_df(spark, "team string, members array<string>, weight bigint", rows)


@pytest.fixture(scope="module")
def mixed_teams():
    """Return small teams, overlapping large teams, a hub node, a disconnected pair and an isolated node."""
    rng = random.Random(1)
    people = [f"p{i}" for i in range(90)]
    teams = [
        (rng.sample(people, size), rng.randint(1, 2))
        for size in [2, 3, 4] * 15 + [16, 17, 25, 40]
    ]
    return (
        teams
        + [(["hub", person], 1) for person in people[::2]]
        + [(["x", "y"], 3), (["loner"], 1)]
    )


def test_partner_counts(spark, mixed_teams):
    adjacency = brute_force.build_weighted_adjacency(mixed_teams)
    assert_same_rows(
        partner_counts(make_teams_df(spark, mixed_teams)),
        [(a, len(adjacency[a])) for a in adjacency],
    )


def test_find_edges_by_min_weight(spark, mixed_teams):
    adjacency = brute_force.build_weighted_adjacency(mixed_teams)
    expected = [
        (a, b, weight)
        for a in adjacency
        for b, weight in adjacency[a].items()
        if a < b and weight >= 2
    ]
    assert_same_rows(
        find_edges_by_min_weight(make_teams_df(spark, mixed_teams), 2), expected
    )


def test_huge_team_is_not_expanded_into_pairwise_edges(spark):
    members = [f"p{i:06d}" for i in range(100_000)]
    teams_df = make_teams_df(spark, [(members, 1), (["guest", *members[:2]], 1)])
    assert to_sorted_rows(find_edges_by_min_weight(teams_df, 2)) == [
        (members[0], members[1], 2)
    ]
    assert_same_rows(
        partner_counts(teams_df).groupBy("partner_count").count(),
        [(2, 1), (99_999, 99_998), (100_000, 2)],
    )


def test_pagerank_matches_brute_force_within_tolerance(spark, mixed_teams):
    scores = dict(to_sorted_rows(pagerank(make_teams_df(spark, mixed_teams))))
    assert scores == pytest.approx(
        brute_force.pagerank(brute_force.build_weighted_adjacency(mixed_teams)),
        rel=0.01,
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_shortest_paths_on_chain_longer_than_checkpoint_interval(spark):
    chain = [([f"n{i:02d}", f"n{i + 1:02d}"], 1) for i in range(17)]
    distances_df = shortest_path_lengths(
        make_teams_df(spark, [*chain, (["x", "y"], 1)]),
        make_df(spark, "member string", [("n00",)]),
    )
    assert_same_rows(
        distances_df,
        [
            (f"n{hops:02d}", hops, f"n{hops - 1:02d}" if hops else None)
            for hops in range(18)
        ],
    )


def test_finds_planted_communities_regardless_of_partitioning(spark):
    rng = random.Random(2)
    groups = [[f"{letter}{i}" for i in range(8)] for letter in "abcd"]
    teams_df = make_teams_df(
        spark,
        [(rng.sample(g, 4), 1) for g in groups for _ in range(20)]
        + [(["a0", "b0"], 1)],
    )
    assignments = to_sorted_rows(find_communities(teams_df))
    assert (
        len({(member[0], community) for member, _, community in assignments})
        == len({row[2] for row in assignments})
        == 4
    )
    assert to_sorted_rows(find_communities(teams_df.repartition(5))) == assignments


def test_connected_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1000 + n) for n in range(200)]
        + [(5000, 5000), (0, 1), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    adjacency = brute_force.build_weighted_adjacency((edge, 1) for edge in edges)
    components = {}
    for node, component in to_sorted_rows(
        connected_components(make_df(spark, "source int, target int", edges))
    ):
        components.setdefault(component, set()).add(node)
    assert set(map(frozenset, components.values())) == {
        frozenset(brute_force.bfs_distances(adjacency, node)) for node in adjacency
    }
    assert all(component in nodes for component, nodes in components.items())


def test_large_team_is_not_expanded_when_all_members_have_second_team(
    spark, monkeypatch
):
    members = [f"p{i}" for i in range(2000)]
    teams_df = make_teams_df(
        spark,
        [
            (members, 1),
            *(
                ([member, *(f"{member}-{n}" for n in range(16))], 1)
                for member in members
            ),
        ],
    )
    checkpoints = []
    monkeypatch.setattr(
        teams_module,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    assert_same_rows(
        partner_counts(teams_df).groupBy("partner_count").count(),
        [(16, 32_000), (2015, 2000)],
    )
    assert find_edges_by_min_weight(teams_df, 2).isEmpty()
    assert max(df.count() for df in checkpoints) <= 17 * len(members)
