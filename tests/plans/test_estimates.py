"""Tests that compare approximate aggregations with exact results."""

import numpy as np
import pytest

from reelscore.plans.estimates.sketches import (
    TRACK_QUANTILES,
    approx_distinct_composers,
    approx_track_quantiles,
    approx_weekly_albums,
    find_frequent_albums,
)
from tests.awkward import make_edge_case_tables
from tests.support import query_duckdb, to_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def data(request, data_root, make_data):
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else make_data(**make_edge_case_tables())
    )


def test_distinct_composers(spark, data):
    exact_sql = """SELECT genre_id, decade, count(DISTINCT composer)
               FROM composer_credits JOIN genre_films USING (movie_id) GROUP BY ALL"""
    expected = {
        row[:2]: row[2] for row in to_sorted_rows(query_duckdb(data, exact_sql))
    }
    estimated = {
        row[:2]: row[2]
        for row in to_sorted_rows(approx_distinct_composers(spark, data))
    }
    assert estimated == pytest.approx(expected, rel=0.03)


def test_track_quantiles(spark, data):
    exact_sql = r"""
        SELECT album_type, nullif(try_cast(regexp_extract(release_date, '^\d{4}') AS INT), 0) // 10 * 10, list(ms)
        FROM (SELECT *, unnest([t.duration_ms FOR t IN tracks.items]) AS ms FROM album_catalog)
        WHERE ms > 0 GROUP BY ALL"""
    durations_by_group = {
        row[:2]: np.array(row[2])
        for row in to_sorted_rows(query_duckdb(data, exact_sql))
    }
    estimated = {
        row[:2]: row[2:] for row in to_sorted_rows(approx_track_quantiles(spark, data))
    }
    assert estimated.keys() == durations_by_group.keys()
    for key, (count, *quantiles) in estimated.items():
        assert count == len(durations_by_group[key]) and quantiles == sorted(quantiles)
        for probability, value in zip(TRACK_QUANTILES.values(), quantiles, strict=True):
            assert value in durations_by_group[key]
            assert (durations_by_group[key] < value).sum() <= (
                probability + 0.002
            ) * count + 1
            assert (durations_by_group[key] <= value).sum() >= (
                probability - 0.002
            ) * count - 1


def test_weekly_albums(spark, data, out_dir, warehouse):
    exact_sql = """SELECT timezone('UTC', requested_at)::DATE, list(album_id)
               FROM album_responses WHERE http_status = 200 GROUP BY ALL"""
    albums_by_day = dict(to_sorted_rows(query_duckdb(data, exact_sql)))
    estimated = to_sorted_rows(approx_weekly_albums(spark, data, out_dir))
    assert [row[0] for row in estimated] == list(albums_by_day)
    for day, *counts in estimated:
        window_albums = [
            {
                a
                for other_day in albums_by_day
                if 0 <= (day - other_day).days < n
                for a in albums_by_day[other_day]
            }
            for n in (1, 7, 9999)
        ]
        assert counts == pytest.approx(list(map(len, window_albums)), rel=0.03)
    assert (
        warehouse.snapshot("daily_album_sketches")
        .read()
        .filter("length(albums) > 17000")
        .isEmpty()
    )


def test_frequent_albums_include_album_at_threshold_in_long_tail_data(spark):
    album_id_expr = "CASE WHEN id % 500 = 0 THEN 'at' WHEN id % 500 = 1 AND id > 1 THEN 'below' ELSE string(id) END"
    search_results_df = spark.range(0, 100_000, numPartitions=7).selectExpr(
        f"struct({album_id_expr} AS id) AS album"
    )
    assert to_sorted_rows(find_frequent_albums(search_results_df)) == [
        ("at", 200, 100_000)
    ]
