"""Tests for late data, duplicate delivery and crash recovery, with arrival order controlled by each test."""

import datetime
import json

import pytest

from reelscore.jobs import all_jobs
from reelscore.streaming.answers import ResponseMatcher
from reelscore.streaming.genres import GenreStatsAggregator
from reelscore.streaming.health import HealthMonitor
from reelscore.streaming.ingest import AlbumEnricher, CatalogUpdater
from reelscore.streaming.jumps import JumpDetector
from reelscore.streaming.sessions import SessionTracker
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    query_duckdb,
    to_sorted_rows,
    count_scanned_rows,
    write_table,
)


@pytest.fixture
def deliver(tmp_path):
    """Write one file to each of a job's input directories, process all available data, and return the result rows."""

    def run(job, *batches):
        input_dirs = [tmp_path / name for name in job.inputs]
        for input_dir, rows in zip(input_dirs, batches, strict=True):
            write_table(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                input_dir.name,
                rows,
            )
        job.follow(*map(str, input_dirs)).awaitTermination()
        return to_sorted_rows(job.result())

    return run


def make_response(response_id, minutes, status=200, **body):
    return (
        response_id,
        "a",
        at(minutes=minutes),
        at(minutes=minutes),
        status,
        json.dumps(body),
    )


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_collect_albums", "rejects"),
        ("stream_genre_stats", "figures"),
        ("stream_top_composers", "ranking"),
        ("stream_lookup_sessions", "sessions"),
        ("stream_popularity_jumps", "alerts"),
        ("stream_hit_lookup_join", "matches"),
    ],
)
def test_mid_batch_crash_causes_no_loss_or_duplicates(
    spark, make_data, out_dir, crash_before, name, last_table
):
    data_dir = make_data(**make_edge_case_tables(seed=2))
    with crash_before(last_table):
        all_jobs()[name](spark, data_dir, out_dir)
    assert_same_rows(
        all_jobs()[name](spark, data_dir, out_dir),
        query_duckdb(data_dir, f"SELECT * FROM {name}"),
    )


def test_earlier_hit_replaces_later_hit_for_same_album(spark, warehouse, deliver):
    job = AlbumEnricher(warehouse, make_df(spark, "album_catalog", [{"id": "a"}]))
    assert deliver(
        job, [(5, "Later", {"id": "a"}, at()), (6, "Lost", {"id": "x"}, at())]
    )[0][1:3] == (5, "Later")
    assert [row[1:3] for row in deliver(job, [(2, None, {"id": "a"}, at())])] == [
        (2, "UNKNOWN TITLE")
    ]
    assert to_sorted_rows(job.rejects.read()) == [(6, "Lost", "x", "no_details")]


def test_late_response_does_not_restore_deleted_album(warehouse, deliver):
    job = CatalogUpdater(warehouse)
    assert (
        deliver(
            job, [make_response(1, 0, name="Old", label="L"), make_response(3, 20, 404)]
        )
        == []
    )
    assert (
        deliver(
            job,
            [make_response(2, 10, name="Late"), (*make_response(9, 90)[:-1], "<html>")],
        )
        == []
    )
    assert deliver(job, [make_response(4, 20, name="Back")]) == [
        ("a", 4, at(minutes=20), "Back", None, None, None)
    ]
    assert to_sorted_rows(job.quarantine.read().select("body")) == [("<html>",)]


def test_hourly_stats_include_late_responses_and_ignore_duplicates(warehouse, deliver):
    job = HealthMonitor(warehouse)
    deliver(job, [make_response(1, 0), make_response(2, 100_000)])
    assert (at(), 2, 1, 0, 1, 0, 0, 0.5) in deliver(
        job, [make_response(1, 0), make_response(3, 59, 429)]
    )


def test_late_response_merges_two_sessions(warehouse, deliver):
    job = SessionTracker(warehouse)
    assert len(deliver(job, [make_response(1, 0), make_response(3, 20, None)])) == 2
    assert deliver(job, [make_response(2, 10, 500), make_response(1, 0)]) == [
        ("a", at(), at(minutes=20), 3, 1, None)
    ]


def test_late_popularity_reading_retracts_alert(warehouse, deliver):
    job = JumpDetector(warehouse)
    minutes_per_day = 24 * 60
    alerts = deliver(
        job,
        [
            make_response(1, 0, popularity=50),
            make_response(3, 2 * minutes_per_day, popularity=40),
        ],
    )
    assert alerts == [
        ("a", datetime.date(2025, 1, 8), 40, datetime.date(2025, 1, 6), -10)
    ]
    assert deliver(job, [make_response(2, minutes_per_day, popularity=45)]) == []


def test_hit_matches_earliest_response_regardless_of_arrival_order(warehouse, deliver):
    job = ResponseMatcher(warehouse)
    assert deliver(
        job, [(1, "Alpha", {"id": "a"}, at(minutes=50))], [make_response(9, 111)]
    ) == [(1, "a", None, None)]
    assert deliver(job, [], [make_response(8, 110)]) == [(1, "a", 8, 3600)]
    assert deliver(job, [], [make_response(5, -1)]) == [(1, "a", 8, 3600)]
    assert deliver(job, [], [make_response(7, 50.01), make_response(6, 50, 500)]) == [
        (1, "a", 7, 0)
    ]


def test_repeated_replay_ingests_only_new_rows(spark, make_data, warehouse):
    def replay_and_count(movie_ids):
        data_dir = make_data(
            movies=[
                {"movie_id": i, "genre_ids": [7], "fetched_at": at()} for i in movie_ids
            ]
        )
        return (
            GenreStatsAggregator(warehouse)
            .replay(data_dir, deliveries=2)
            .first()
            .Total_Movie_Counts
        )

    assert [
        replay_and_count([2, 4]),
        replay_and_count([1, 2, 4, 5]),
        replay_and_count([1, 2, 4, 5]),
    ] == [2, 4, 4]


def test_redelivered_malformed_response_is_quarantined_once(warehouse, deliver):
    job = CatalogUpdater(warehouse)
    malformed_response = (*make_response(9, 90)[:-1], "<html>")
    deliver(job, [malformed_response, malformed_response])
    deliver(job, [malformed_response])
    assert job.quarantine.read().count() == 1


def test_backlog_is_processed_in_bounded_batches(warehouse, tmp_path):
    for i in range(3):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet",
            "movies",
            [{"movie_id": i, "genre_ids": [7]}],
        )
    job = GenreStatsAggregator(warehouse)
    job.follow(str(tmp_path / "inbox"), max_batch_bytes=1).awaitTermination()
    assert len(job.figures.commits()) == job.result().first().Total_Movie_Counts == 3


def test_small_batch_prunes_state_partitions(spark, warehouse, deliver, settings):
    settings({"spark.sql.parquet.enableVectorizedReader": "false"})
    job = JumpDetector(warehouse)
    deliver(
        job, [(i, f"a{i}", *make_response(i, 0, popularity=1)[2:]) for i in range(320)]
    )
    days_df = job.days.read(make_df(spark, "album_id string", [("a7",)]))
    assert days_df.count() == 1 < count_scanned_rows(days_df) < 32
