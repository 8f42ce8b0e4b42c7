from collections import Counter

import pytest

from reelscore.plans.composers.identities import (
    rank_resolved_composers,
    resolve_composer_identities,
)
from reelscore.plans.composers.network import composer_communities, composer_pagerank
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    query_duckdb,
    read_records,
    to_sorted_rows,
)


def artist_links(data_dir) -> dict[str, Counter]:
    adjacency = {}
    for artist, partner, weight in to_sorted_rows(
        query_duckdb(data_dir, "SELECT artist, partner, weight FROM artist_links")
    ):
        adjacency.setdefault(artist, Counter())[partner] = weight
    return adjacency


def test_pagerank_is_within_one_percent_of_exact_solution(spark, data_root):
    adjacency = artist_links(data_root / "sf0.1")
    pagerank_rows = to_sorted_rows(composer_pagerank(spark, str(data_root / "sf0.1")))
    assert {artist: degree for artist, degree, _ in pagerank_rows} == {
        artist: len(adjacency[artist]) for artist in adjacency
    }
    assert {artist: score for artist, _, score in pagerank_rows} == pytest.approx(
        brute_force.pagerank(adjacency), rel=0.01
    )
    assert sum(row[2] for row in pagerank_rows) == pytest.approx(1, abs=1e-9)


def test_communities_have_high_modularity_and_are_labeled_by_min_member(
    spark, data_root
):
    adjacency = artist_links(data_root / "sf0.1")
    actual = to_sorted_rows(composer_communities(spark, str(data_root / "sf0.1")))
    labels = {row[0]: row[2] for row in actual}
    community_sizes = Counter(labels.values())
    assert_same_rows(
        actual,
        [
            (a, adjacency[a].total(), labels[a], community_sizes[labels[a]])
            for a in adjacency
        ],
    )
    assert all(
        label <= artist and labels[label] == label for artist, label in labels.items()
    )
    assert brute_force.modularity(adjacency, labels) > 0.55


def test_identity_resolution_merges_variants_but_not_frequent_names(spark, make_data):
    # Synthetic credits, some deliberately misspelled.
    album_counts = {
        "Ann Möller": 6,
        " ANN MOLLER ": 1,
        "Ann Möller, Jr.": 1,
        "Ann Möllr": 1,
        "Al Bo": 5,
        "Al Ba": 1,
    }
    album_counts |= {
        "Jon Tallis": 4,
        "Jan Tallis": 3,
        "Jen Tallis": 1,
        "Ensemble 1": 3,
        "Ensemble 2": 1,
        "!!!": 1,
    }
    albums = [
        (f"{credit}/{n}", credit)
        for credit, count in album_counts.items()
        for n in range(count)
    ]
    data_dir = make_data(
        album_catalog=[
            {"id": id_, "artists": [{"name": credit}, {"name": ""}, None]}
            for id_, credit in albums
        ],
        soundtracks_raw=[
            {"album_id": "Ann Möller/0", "album_info": {"artists": ["Anne Möller"]}}
        ],
    )
    resolved = to_sorted_rows(resolve_composer_identities(spark, data_dir))
    assert {
        credit: (composer, variant)
        for credit, composer, variant, *_ in resolved
        if credit != composer
    } == {
        " ANN MOLLER ": ("Ann Möller", "spelling"),
        "Ann Möller, Jr.": ("Ann Möller", "suffix"),
        "Ann Möllr": ("Ann Möller", "typo"),
        "Anne Möller": ("Ann Möller", "typo"),
        "Jen Tallis": ("Jon Tallis", "typo"),
    }
    assert ("Ann Möller", "Ann Möller", "same", 6, 9) in resolved
    assert len(resolved) == len(album_counts) + 1
    assert ("Al Ba", "Al Bo", "typo", 1, 6) in to_sorted_rows(
        resolve_composer_identities(spark, data_dir, min_typo_length=4)
    )


def test_identity_resolution_agrees_with_manual_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    composer_by_credit = dict(
        to_sorted_rows(
            resolve_composer_identities(spark, data_dir).select("credit", "composer")
        )
    )
    is_correct = [
        (composer_by_credit[label["credit_a"]] == composer_by_credit[label["credit_b"]])
        == label["same_person"]
        for label in read_records(data_dir, "credit_labels")
        if label["same_person"] is not None
        and {label["credit_a"], label["credit_b"]} <= composer_by_credit.keys()
    ]
    assert sum(is_correct) > 0.96 * len(is_correct) > 100


def test_composer_is_counted_once_per_movie_across_name_variants(spark):
    movies = [{"title": title, "genre_ids": [1]} for title in ("A", "a", "B")]
    albums = [
        ("A", ["Cy", "Cy, Jr.", "various artists"]),
        ("A", ["Cy"]),
        ("B", ["Cy, Jr.", "Dee"]),
    ]
    documents = [
        {"movie_title": title, "album_info": {"artists": artists}}
        for title, artists in albums
    ]
    identity_rows = [
        ("Cy", "Cy"),
        ("Cy, Jr.", "Cy"),
        ("Dee", "Dee"),
        ("various artists", "Various Artists"),
    ]
    identities_df = make_df(spark, "credit string, composer string", identity_rows)
    ranked_df = rank_resolved_composers(
        make_df(spark, "movies", movies),
        make_df(spark, "soundtracks_raw", documents),
        identities_df,
    )
    assert to_sorted_rows(ranked_df) == [(1, 1, "Cy", 3), (1, 2, "Dee", 1)]
