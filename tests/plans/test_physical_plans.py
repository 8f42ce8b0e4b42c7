"""Test physical plan properties that cannot be observed in query results on small datasets."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelscore.jobs import all_jobs
from reelscore.plans.composers.careers import summarize_careers
from reelscore.plans.genres.soundtracks import (
    avg_track_count,
    count_composer_mentions,
    compute_track_averages,
)
from reelscore.plans.genres.stats import genre_stats
from reelscore.plans.genres.top_movies import top_movies
from reelscore.plans.ingest.clients import ingest_through_clients
from reelscore.plans.ingest.search import titles_by_date
from reelscore.plans.ingest.service import ServiceConfig, fetch_with_retries
from reelscore.plans.matching.pairs import find_nearest_soundtracks
from reelscore.plans.popularity.correlations import fit_all_pairs
from reelscore.plans.relations import flatten_documents
from reelscore.plans.responses.parsing import extract_popularity_readings
from reelscore.plans.views.genres import candidate_movies
from reelscore.sources.inputs import read_table
from tests.support import get_executed_plan, make_df, to_sorted_rows

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def data(data_root, settings) -> str:
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return str(data_root / "sf0.001")


def test_filters_are_pushed_down_to_scan(spark, data):
    assert "GreaterThanOrEqual(release_date,2025-01-01)" in get_executed_plan(
        titles_by_date(spark, data)
    )
    assert "GreaterThan(vote_count,10000)" in get_executed_plan(
        candidate_movies(spark, data)
    )


def test_unused_nested_fields_are_pruned(spark, data):
    expected_schema = (
        "ReadSchema: struct<movie_title:string,album_info:struct<total_tracks:int>>"
    )
    assert expected_schema in get_executed_plan(avg_track_count(spark, data))


def test_genre_stats_uses_one_shuffle(spark, data):
    assert get_executed_plan(genre_stats(spark, data)).count("Exchange") == 1


def test_top_movies_filters_soundtracks_with_broadcast_semi_join(spark, data):
    assert "LeftSemi, BuildRight" in get_executed_plan(top_movies(spark, data))


def test_response_body_is_parsed_once(spark, data):
    assert (
        get_executed_plan(
            extract_popularity_readings(read_table(spark, data, "album_responses"))
        ).count("parseJson")
        == 1
    )


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of the test's checkpoints and writes."""
    captured_plans = []

    def with_plan_capture(action, get_df):
        def wrapper(target, *args, **kwargs):
            captured_plans.append(physical_plan(get_df(target)))
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_plan_capture(
                getattr(DataFrameWriter, method), lambda writer: writer._df
            ),
        )
    return captured_plans


def physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    ("name", "limits"),
    [
        ("parse_album_responses", {"album_responses.parquet": 1, "parseJson": 1}),
        ("clean_soundtrack_lines", {"soundtrack_lines.parquet": 1, "parseJson": 1}),
        ("genre_report", {"movies.parquet": 3, "soundtracks_raw.parquet": 1}),
        (
            "enrich_albums",
            {
                "movie_albums.parquet": 4,
                "album_catalog.parquet": 2,
                "soundtracks_raw.parquet": 1,
            },
        ),
        ("soundtrack_coverage", {"movies.parquet": 1}),
    ],
)
def test_jobs_have_expected_scan_and_parse_counts(spark, data, plans, name, limits):
    plans.append(physical_plan(all_jobs()[name](spark, data)))
    assert {pattern: "".join(plans).count(pattern) for pattern in limits} == limits


def test_ingest_has_expected_scan_counts(spark, data, plans):
    plans.append(physical_plan(ingest_through_clients(spark, data)))
    scans = [line for line in "".join(plans).splitlines() if "FileScan" in line]
    expected_counts = {
        "/movies.parquet": 1,
        "/movie_albums/": 2,
        "/search_answers/": 3,
        "/album_answers/": 5,
    }
    assert {
        table: sum(table in scan for scan in scans) for table in expected_counts
    } == expected_counts


@pytest.mark.parametrize(("calls_per_batch", "shuffles"), [(10, [0, 0, 0]), (30, [1])])
def test_single_client_shuffles_only_if_batch_is_not_staged(
    spark, warehouse, plans, calls_per_batch, shuffles
):
    # Stub service that returns HTTP 200 for every key.
    service = ServiceConfig(
        lambda: lambda key: (200, "{}"),
        max_concurrent_calls=1,
        calls_per_batch=calls_per_batch,
    )
    assert (
        fetch_with_retries(
            spark.range(30).selectExpr("string(id) AS key"),
            "key",
            service,
            warehouse.log("answers"),
        ).count()
        == 30
    )
    assert [
        plan.count("Exchange") for plan in plans if "MapInArrow" in plan
    ] == shuffles


def test_skewed_title_does_not_cause_join_explosion(spark):
    count = 100_000
    movies = spark.range(count).selectExpr(
        "id AS movie_id",
        "'Hot' AS title",
        "array(1) AS genre_ids",
        "'2001-01-01' AS release_date",
        "id % 10 AS vote_average",
    )
    documents = spark.range(count).selectExpr(
        "string(id) AS album_id",
        "'HOT' AS movie_title",
        "struct(4 AS total_tracks, array('Ann') AS artists, string(2000 + id % 3) AS release_date) AS album_info",
        "struct(id % 100 AS popularity, struct(array(struct(1L AS duration_ms)) AS items) AS tracks) AS album_details",
    )
    soundtracks = flatten_documents(documents)
    assert to_sorted_rows(
        compute_track_averages(movies, soundtracks, make_df(spark, "genres", []))
    ) == [(1, count**2, 4.0)]
    assert to_sorted_rows(count_composer_mentions(movies, soundtracks)) == [
        (1, "Ann", count**2)
    ]
    assert fit_all_pairs(movies, soundtracks).first().pair_count == count**2
    assert to_sorted_rows(summarize_careers(movies, documents)) == [
        ("Ann", count, count, 2001, 2001, 4.5, 1)
    ]
    assert to_sorted_rows(
        find_nearest_soundtracks(movies, documents)
        .groupBy("album_id")
        .agg(F.count("*"))
    ) == [("1", count)]
