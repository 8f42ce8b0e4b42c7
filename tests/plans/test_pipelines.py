"""Integration tests for jobs and stages that consume upstream output. All service responses are synthetic."""

import json
from collections import Counter

import pytest

from reelscore.plans.cleaning.soundtracks import clean_soundtracks
from reelscore.plans.genres.report import genre_report
from reelscore.plans.genres.soundtracks import avg_track_count, top_composers
from reelscore.plans.genres.stats import genre_stats
from reelscore.plans.genres.top_movies import top_movies
from reelscore.plans.ingest.clients import ingest_through_clients
from reelscore.plans.ingest.dashboard import refresh_dashboard
from reelscore.plans.ingest.enrich import enrich_albums
from reelscore.plans.ingest.movie_files import load_movie_files
from reelscore.plans.ingest.search import collect_albums
from reelscore.plans.ingest.service import (
    ServiceConfig,
    fetch_search_results,
    remote_album_lookup,
)
from reelscore.plans.views.movies import search_queries
from reelscore.sources.inputs import Inputs, Source, read_table
from tests.support import assert_same_rows, at, query_duckdb, to_sorted_rows

TITLES = ["Alpha", "Flaky", "Alpha", "Gone", "Down", "Silent", "Unreachable"]


def movie(number: int, title: str) -> dict:
    vote_stats = {"vote_average": 5.0 + number, "vote_count": 20_000}
    return {
        "movie_id": number,
        "title": title,
        "genre_ids": [1],
        "release_date": "2025-01-01",
        **vote_stats,
    }


def write_json_lines(path, documents) -> str:
    path.write_text("\n".join(map(json.dumps, documents)))
    return str(path)


@pytest.fixture
def services(tmp_path):
    """Return stub client factories keyed by parameter name, and a function that counts calls per key."""
    call_log = tmp_path / "calls.txt"

    def record_call(key: str) -> int:
        with call_log.open("a") as log_file:
            log_file.write(f"{key}\n")
        return call_log.read_text().split().count(key)

    def search(query):
        title = query.split()[0]
        record_call(title)
        items = [] if title == "Silent" else [{"id": title.lower(), "total_tracks": 9}]
        return 503 if title == "Unreachable" else 200, json.dumps(
            {"albums": {"items": items}}
        )

    def lookup(album_id):
        status = {
            "gone": 404,
            "down": 500,
            "flaky": 429 if record_call(album_id) == 1 else 200,
        }.get(album_id, 200)
        return status, json.dumps(
            {"name": f"Album {album_id}", "popularity": len(album_id)}
        )

    clients = {"connect_search": lambda: search, "connect_albums": lambda: lookup}
    return clients, lambda: Counter(call_log.read_text().split())


def test_json_movies_to_genre_report_end_to_end(
    spark, make_data, tmp_path, out_dir, warehouse, services
):
    clients, _ = services
    movies_path = write_json_lines(
        tmp_path / "movies.json", map(movie, range(2), TITLES)
    )
    genres_path = write_json_lines(
        tmp_path / "genres.json", [{"doc_id": 1, "genres": [{"id": 1, "name": "One"}]}]
    )
    empty_data = make_data()
    load_movie_files(spark, movies_path, genres_path, out_dir)
    queries = search_queries(spark, out_dir).select("query").distinct()
    fetch_search_results(queries, ServiceConfig(clients["connect_search"]), warehouse)
    collect_albums(spark, empty_data, out_dir)
    for max_calls, expected_found in ((1, 1), (2, 2)):
        result = remote_album_lookup(
            spark,
            empty_data,
            out_dir,
            connect=clients["connect_albums"],
            max_calls=max_calls,
        )
        assert result.filter("outcome = 'found'").count() == expected_found
    enrich_albums(spark, empty_data, out_dir)

    assert clean_soundtracks(spark, empty_data, out_dir).count() == 2
    assert to_sorted_rows(
        genre_report(spark, empty_data, out_dir).select("top_movie_count", "top_movie")
    ) == [(2, "Flaky")]
    assert_same_rows(
        top_movies(spark, Inputs(empty_data, warehouse=out_dir)),
        warehouse.snapshot("report/top_movies").read(),
    )


def test_resumed_ingest_does_not_duplicate_committed_calls_or_hits(
    spark, make_data, out_dir, warehouse, services, crash_before
):
    clients, get_call_counts = services
    data = make_data(
        movies=map(movie, range(7), TITLES),
        soundtracks_raw=[("gone", "Old", None, None, "by hand")],
    )
    for table, after_writes in (("logged", 0), ("album_answers", 1)):
        with crash_before(table, after_writes):
            ingest_through_clients(spark, data, out_dir, calls_per_batch=3, **clients)

    assert to_sorted_rows(ingest_through_clients(spark, data, out_dir, **clients)) == [
        ("alpha", 2, 1, "found", "Alpha", None, "Album alpha", 5),
        ("down", 1, 3, "error", None, None, None, None),
        ("flaky", 1, 2, "found", "Flaky", None, "Album flaky", 5),
        ("gone", 1, 1, "missing", "Old", "by hand", None, None),
    ]
    assert get_call_counts() == {
        **dict.fromkeys(TITLES, 1),
        "alpha": 1,
        "down": 3,
        "flaky": 2,
        "gone": 1,
    }
    failed_searches = (
        warehouse.snapshot("failed_searches").read().select("search_term", "reason")
    )
    assert to_sorted_rows(failed_searches) == [
        ("Silent", "the search has no results"),
        ("Unreachable", "HTTP status 503"),
    ]
    assert to_sorted_rows(
        warehouse.snapshot("fetch_rejects").read().select("album_id")
    ) == [("down",), ("gone",)]


def test_ingest_fetches_only_albums_in_log_position_range(spark, make_data, services):
    hits = [
        (10 * position, f"Title {position}", {"id": album_id}, at())
        for position, album_id in enumerate("abac", start=1)
    ]
    result = ingest_through_clients(
        spark,
        make_data(movie_albums=hits),
        first_position=2,
        last_position=3,
        **services[0],
    )
    assert to_sorted_rows(result.select("album_id", "hit_count", "movie_title")) == [
        ("a", 2, "Title 1"),
        ("b", 1, "Title 2"),
    ]


def test_ingest_counts_duplicate_hits_and_skips_hits_without_album_id(
    spark, make_data, services
):
    clients, get_call_counts = services
    hits = [
        (1, None, {"id": "a"}, at()),
        (2, "No id", {"id": None}, at()),
        (3, "No album", None, at()),
    ] * 2
    data = make_data(
        movies=map(movie, [1, 1, 2, 3], ["Alpha", "Alpha", "", None]), movie_albums=hits
    )
    result = ingest_through_clients(spark, data, **clients).select(
        "album_id", "hit_count", "movie_title"
    )
    assert to_sorted_rows(result) == [("a", 2, "UNKNOWN TITLE"), ("alpha", 2, "Alpha")]
    assert get_call_counts() == {"Alpha": 1, "a": 1, "alpha": 1}


def test_refresh_matches_individual_stages_and_standalone_reports(
    spark, data_root, out_dir, warehouse
):
    data = str(data_root / "sf0.01")
    summary = refresh_dashboard(spark, data, out_dir, search_batches=2)
    movies, hits = (
        read_table(spark, out_dir, name) for name in ("movies", "movie_albums")
    )
    assert_same_rows(
        movies.select("movie_id"),
        query_duckdb(data, "SELECT movie_id FROM dedupe_movies"),
    )
    expected_log_sql = """
        SELECT search_term, album_id FROM (
            SELECT search_term, album_id, (0, seq) AS place FROM compact_hit_log
            UNION ALL
            SELECT search_term, album.id, (1, min(movie_id))
            FROM searched_movies SEMI JOIN dedupe_movies USING (movie_id) ANTI JOIN compact_hit_log USING (search_term)
            WHERE status = 'stored' GROUP BY search_term, album.id)
        ORDER BY place"""
    actual_log = hits.orderBy("seq").selectExpr(
        "search_term", "raw_data.id AS album_id"
    )
    assert (
        actual_log.toArrow().to_pylist()
        == query_duckdb(data, expected_log_sql).to_pylist()
    )

    reports = {
        "stats": genre_stats,
        "top_movies": top_movies,
        "track_average": avg_track_count,
        "composers": top_composers,
    }
    for name, job in reports.items():
        assert_same_rows(
            job(spark, out_dir), warehouse.snapshot(f"report/{name}").read()
        )
    assert_same_rows(
        summary.drop("pair_count", "top_composer_count"), genre_report(spark, out_dir)
    )


def test_refresh_resumes_after_crash_and_ingests_new_movies_on_rerun(
    spark, make_data, tmp_path, out_dir, warehouse, crash_before
):
    data = make_data(
        genres=[(1, [{"id": 1, "name": "One"}])],
        search_results=[
            (f"{title} Movie Sound Track", 1, {"id": title, "total_tracks": 4})
            for title in ("Alpha", "Beta")
        ],
        album_catalog=[{"id": title, "popularity": 1} for title in ("Alpha", "Beta")],
    )

    def refresh(*titles):
        source = Source(
            write_json_lines(tmp_path / "movies.json", map(movie, range(9), titles)),
            "json",
        )
        summary = refresh_dashboard(spark, Inputs(data, {"movies": source}), out_dir)
        return to_sorted_rows(
            summary.select("Total_Movie_Counts", "pair_count", "top_movie")
        )

    with crash_before("soundtracks_raw"):
        refresh("Alpha", "Alpha", "Silent")
    assert refresh("Alpha", "Alpha", "Silent") == [(2, 1, "Alpha")]
    assert len(warehouse.snapshot("movies").commits()) == 1
    assert refresh("Alpha", "Alpha", "Silent", "Beta") == [(3, 2, "Beta")]
    assert to_sorted_rows(
        read_table(spark, out_dir, "movie_albums").select("seq", "search_term")
    ) == [(1, "Alpha"), (2, "Beta")]
    assert warehouse.log("backfill_rejects").read().count() == 1
    assert warehouse.snapshot("refresh/row_counts").read().first().kept_movies == 3
