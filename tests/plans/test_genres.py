"""Tests for the genre dashboard metrics, using a small dataset with hand-computed expected values."""

import json
from pathlib import Path

import pytest

from reelscore.jobs import all_jobs
from reelscore.plans.genres.combinations import find_frequent_combinations
from reelscore.plans.genres.names import genre_lookup, genre_names
from reelscore.plans.genres.report import genre_dashboard, genre_report
from reelscore.plans.genres.soundtracks import (
    avg_track_count,
    count_composer_mentions,
    top_composers,
)
from reelscore.plans.genres.stats import genre_stats
from reelscore.plans.genres.timeline import (
    genre_timeline,
    merge_incremental_load,
    refresh_genre_timeline,
    compute_yearly_means,
)
from reelscore.plans.genres.top_movies import (
    rating_popularity_fit,
    top_movie_gaps,
    top_movies,
)
from tests.support import assert_same_rows, at, make_df, to_sorted_rows

GENRES = [
    [(12, "Adventure"), (18, "Drama"), (0, "Zero")],
    [(18, "Drama"), (99, "Empty")],
]
MOVIES = [
    (1, "Alpha", [12, 18], "2001-05-01", 9.0, 20000, 50.0),
    (2, "Beta", [12], "2001-12-31", 8.0, 15000, 30.0),
    (3, "Gamma", [12, 12], "2002-01-01", 7.0, 10001, 10.0),
    (4, "Alpha", [12], "2010-07-04", 6.0, 12000, 20.0),
    (5, "Delta", [12], "", 9.5, 10000, None),
    (6, "Epsilon", [12], None, 8.5, 30000, 40.0),
    (7, "Zeta", [12], "2002-06-15", 8.0, 11000, 30.0),
    (8, "", [18], "2001-06-01", 5.0, 10, 1.0),
    (9, None, None, "2001-07-01", 4.0, 5, 1.0),
    (10, "Eta", [0], "2003-01-01", 3.0, 1, 2.0),
]
SOUNDTRACKS = [
    ("a1", "ALPHA", 80, 10, ["Ann", "Bob"], 3000),
    ("a2", "Beta", 60, 20, ["Ann"], 2000),
    ("a3", "beta", 10, 4, ["Cy, Jr."], 500),
    ("a4", "Gamma", 70, 15, [], 0),
    ("a5", "Delta", 90, None, ["Bob"], 100),
    ("a6", "Epsilon", None, 8, None, 700),
]


@pytest.fixture
def data(make_data):
    documents = [
        {
            "album_id": album_id,
            "movie_title": title,
            "album_info": {"total_tracks": total_tracks, "artists": artists},
            "album_details": {
                "popularity": popularity,
                "tracks": {"items": [{"duration_ms": duration_ms}]},
            },
        }
        for album_id, title, popularity, total_tracks, artists, duration_ms in SOUNDTRACKS
    ]
    movies = [(*movie, at(days=5 * movie[0])) for movie in MOVIES]
    return make_data(genres=enumerate(GENRES), movies=movies, soundtracks_raw=documents)


def test_genre_names_are_distinct_and_sorted(spark, data):
    assert to_sorted_rows(genre_names(spark, data)) == list(
        enumerate(["Adventure", "Drama", "Empty", "Zero"], 1)
    )


def test_lookup_ignores_case_and_accepts_id_zero(spark, data):
    matches_df = genre_lookup(
        spark, data, ["aDVENTURE", "zero", "Nope"], include_listed=False
    )
    assert to_sorted_rows(matches_df) == [("aDVENTURE", 12), ("zero", 0)]


def test_genre_stats(spark, data):
    assert_same_rows(genre_stats(spark, data, 12), [(12, 8.0, 108001 / 7, 30.0, 7)])
    assert_same_rows(genre_stats(spark, data, 99), [(99, None, None, None, 0)])


def test_timeline_maps_malformed_dates_to_null_year_and_is_sorted(spark, data):
    expected = [
        (None, 9.5, None, 1),
        (2001, 8.5, 40.0, 2),
        (2002, 7.5, 20.0, 2),
        (2010, 6.0, 20.0, 1),
    ]
    assert [row[1:] for row in genre_timeline(spark, data, 12).collect()] == expected


def test_top_movies(spark, data):
    expected = [
        (12, 1, 9.0, 20000, "ALPHA", 80, 10, 3000, "Ann, Bob"),
        (12, 2, 8.0, 15000, "Beta", 60, 20, 2000, "Ann"),
        (12, 3, 7.0, 10001, "Gamma", 70, 15, 0, ""),
    ]
    assert_same_rows(top_movies(spark, data, 12), expected)


@pytest.mark.parametrize(
    ("limits", "titles"),
    [
        ({"pool_size": 2}, ["ALPHA"]),
        ({"result_size": 2}, ["ALPHA", "Beta"]),
        ({"min_votes": 15000}, ["ALPHA"]),
    ],
)
def test_top_movies_applies_limits_without_refilling_candidate_pool(
    spark, data, limits, titles
):
    assert to_sorted_rows(
        top_movies(spark, data, 12, **limits).select("Movie_Title")
    ) == list(zip(titles))


def test_top_movie_gaps_assigns_status_to_every_candidate(spark, data):
    statuses = dict(
        to_sorted_rows(top_movie_gaps(spark, data, 12).select("movie_id", "status"))
    )
    assert statuses == {
        1: "shown",
        6: "incomplete",
        2: "shown",
        7: "no_soundtrack",
        3: "shown",
        4: "repeated_title",
    }


def test_avg_track_count_includes_every_movie_soundtrack_pair(spark, data):
    assert_same_rows(
        avg_track_count(spark, data),
        [(0, 0, 0.0), (12, 6, 11.17), (18, 1, 10.0), (99, 0, 0.0)],
    )


def test_composer_strings_are_split_on_commas(spark, data):
    ranked = to_sorted_rows(
        top_composers(spark, data, 12, composer_count=5).drop("genre_id")
    )
    assert ranked == [
        (1, "Ann", 3),
        (2, "Bob", 3),
        (3, "", 2),
        (4, "Cy", 1),
        (5, "Jr.", 1),
    ]


def test_composer_array_elements_are_not_split(spark):
    movies_df = make_df(spark, "movies", [{"title": "Beta", "genre_ids": [12]}])
    soundtracks_df = make_df(
        spark,
        "Movie_Title string, Artists array<string>",
        [("beta", ["Cy, Jr.", None])],
    )
    assert to_sorted_rows(count_composer_mentions(movies_df, soundtracks_df)) == [
        (12, "Cy, Jr.", 1)
    ]


def test_rating_popularity_fit(spark, data):
    assert_same_rows(
        rating_popularity_fit(spark, data),
        [(12, 3, 0.5, 5.0, 30.0), (18, 1, None, None, None)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "genre_stats",
        "timeline_series",
        "timeline_trend",
        "top_movies",
        "avg_track_count",
        "top_composers",
    ],
)
def test_single_genre_run_matches_filtered_full_run(spark, data_root, name):
    job = all_jobs()[name]
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        job(spark, data_dir, genre_id=0), job(spark, data_dir).filter("genre_id = 0")
    )


def test_rerunning_report_overwrites_previous_output(spark, data, out_dir, warehouse):
    genre_report(spark, data, out_dir)
    summary_df = genre_report(spark, data, out_dir).filter("genre_id IN (12, 99)")
    expected = [
        ("Adventure", 12, 8.0, 108001 / 7, 30.0, 7, 3, 3, "ALPHA", 0.5, 11.17, "Ann"),
        ("Empty", 99, None, None, None, 0, 0, 0, None, None, 0.0, None),
    ]
    assert_same_rows(summary_df, expected)
    expected_counts = {
        "stats": 4,
        "timeline": 6,
        "top_movies": 4,
        "fit": 2,
        "track_average": 4,
        "composers": 5,
    }
    assert {
        name: warehouse.snapshot(f"report/{name}").read().count()
        for name in expected_counts
    } == expected_counts


def test_dashboard_formats_labels_and_exports_records(spark, data, out_dir):
    assert dict(
        to_sorted_rows(
            genre_dashboard(spark, data, out_dir, "aDVENTURE").drop("genre_id")
        )
    ) == {
        "Avg Rating": "8.00",
        "Avg Vote Count": "15429",
        "Avg Popularity": "30.00",
        "Total Movies": "7",
        "Correlation Coefficient": "0.500",
        "Average Track Count": "11.17 tracks",
    }
    exported = {
        folder.name: [
            json.loads(line)
            for file in folder.rglob("*.json")
            for line in file.read_text().splitlines()
        ]
        for folder in Path(out_dir, "dashboard", "12").iterdir()
    }
    assert (len(exported["timeline_series"]), len(exported["top_movies"])) == (9, 3)
    assert {"genre_id": 12, "rank": 1, "Composer": "Ann", "count": 3} in exported[
        "top_composers"
    ]


def test_dashboard_handles_zero_variance_empty_genre_and_unknown_genre(
    spark, data, caplog
):
    def get_labels(name):
        return dict(
            to_sorted_rows(
                genre_dashboard(spark, data, genre_name=name).drop("genre_id")
            )
        )

    assert (
        get_labels("drama")["Correlation Coefficient"]
        == "Not enough variance to compute."
    )
    assert get_labels("empty") == {
        "Avg Rating": None,
        "Avg Vote Count": None,
        "Avg Popularity": None,
        "Total Movies": "0",
    }
    assert get_labels("Nope") == {}
    assert "'Nope' not found" in caplog.text


def test_incremental_merge_is_idempotent_and_does_not_need_earlier_movies(
    spark, data, out_dir, warehouse
):
    refreshed_rows = to_sorted_rows(refresh_genre_timeline(spark, data, out_dir))
    assert_same_rows([row[:-1] for row in refreshed_rows], genre_timeline(spark, data))
    assert (
        to_sorted_rows(refresh_genre_timeline(spark, data, out_dir)) == refreshed_rows
    )

    for _ in range(2):
        totals_df = merge_incremental_load(
            warehouse,
            make_df(
                spark, "movies", [(11, "Iota", [0], "2003-02-02", 5.0, 1, None, at())]
            ),
        )
    assert to_sorted_rows(
        compute_yearly_means(totals_df, "added_movies").filter("genre_id = 0")
    ) == [(0, 2003, 4.0, 2.0, 2, 1)]


def test_incremental_refresh_matches_full_recomputation(
    spark, make_data, out_dir, crash_before
):
    def make_movie(movie_id, days):
        return (
            movie_id,
            "Film",
            [1],
            "2001-01-01",
            float(movie_id),
            1,
            1.0,
            at(days=days),
        )

    initial_movies = [make_movie(2, 0), make_movie(4, 30)]
    with_new_movie = [*initial_movies, make_movie(6, 50)]
    with_late_arrivals = [*with_new_movie, make_movie(7, 1), make_movie(1, 1)]
    with crash_before("timeline_totals", after_writes=1):
        refresh_genre_timeline(spark, make_data(movies=initial_movies), out_dir)
    runs = [
        (initial_movies, "02-01", 1),
        (initial_movies, "02-01", 1),
        (with_new_movie, "02-01", 1),
        (with_new_movie, "02-15", 1),
        (with_late_arrivals, "02-15", 2),
    ]
    for movies, cutoff, expected_added in runs:
        data_dir = make_data(movies=movies)
        refreshed_df = refresh_genre_timeline(
            spark, data_dir, out_dir, f"2025-{cutoff}"
        )
        assert_same_rows(
            refreshed_df,
            [
                (*row, expected_added)
                for row in to_sorted_rows(genre_timeline(spark, data_dir))
            ],
        )


def test_unknown_genre_id_returns_zero_count_and_null_averages(spark, data):
    assert to_sorted_rows(genre_stats(spark, data, genre_id=-5)) == [
        (-5, None, None, None, 0)
    ]


def test_long_infrequent_genre_list_is_not_expanded_into_subsets(spark):
    movies = [{"genre_ids": [2, 10, 2], "vote_average": 6.0}] * 9 + [
        {"genre_ids": list(range(60))}
    ]
    assert_same_rows(
        find_frequent_combinations(make_df(spark, "movies", movies), one_in=5),
        [("2,10", 2, 10, 1.0, 6.0)],
    )
