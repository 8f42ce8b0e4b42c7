"""Tests for the tables that the cleaning jobs write in addition to their returned DataFrames."""

import json

import pytest
from pyspark.sql.types import StructType

from reelscore.plans.cleaning.discovery import profile_json_fields
from reelscore.plans.cleaning.duplicates import (
    compact_hit_log,
    dedupe_movies,
    deduplicate_hits,
)
from reelscore.plans.cleaning.lines import (
    clean_soundtrack_lines,
    import_soundtrack_lines,
)
from reelscore.plans.cleaning.soundtracks import (
    clean_soundtracks,
    export_soundtrack_records,
)
from reelscore.plans.ingest.enrich import get_first_hit_per_album
from reelscore.plans.responses.parsing import parse_album_responses
from reelscore.sources import schemas
from reelscore.sources.inputs import read_table
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, at, make_df, query_duckdb, to_sorted_rows

TABLES = make_edge_case_tables()


@pytest.fixture
def data(make_data):
    return make_data(**TABLES)


def test_rerunning_cleaning_adds_no_duplicates(spark, data, out_dir, warehouse):
    for _ in range(2):
        clean_soundtracks(spark, data, out_dir)
    assert warehouse.snapshot("soundtracks").read().count() == len(
        TABLES["soundtracks_raw"]
    )


def test_json_export_round_trips_and_preserves_nulls(spark, data, out_dir):
    export_soundtrack_records(spark, data, out_dir)
    exported = to_sorted_rows(export_soundtrack_records(spark, data, out_dir))
    expected = query_duckdb(data, "FROM clean_soundtracks").to_pylist()
    assert len(exported) == len(expected)
    assert {id_: json.loads(record) for id_, record in exported} == {
        row["album_id"]: row for row in expected
    }


def test_every_input_line_is_either_cleaned_or_quarantined(
    spark, data, out_dir, warehouse
):
    clean_line_numbers = {
        row.line_no for row in clean_soundtrack_lines(spark, data, out_dir).collect()
    }
    invalid_lines = [
        line for line in TABLES["soundtrack_lines"] if line[0] not in clean_line_numbers
    ]
    assert clean_line_numbers and invalid_lines
    assert_same_rows(warehouse.snapshot("quarantined_lines").read(), invalid_lines)


def test_import_normalizes_artists_to_arrays_and_never_overwrites(
    spark, make_data, out_dir, warehouse
):
    album_artists = [
        ("old", "X"),
        ("a", "first"),
        ("a", {"name": "A"}),
        ("b", ["B", {"name": "C"}, 1]),
        ("c", 7),
        ("", "D"),
    ]
    lines = [
        json.dumps({"album_info": {"album_id": id_, "artists": artists}})
        for id_, artists in album_artists
    ]
    data_dir = make_data(
        soundtrack_lines=enumerate([*lines, "{"]), soundtracks_raw=[{"album_id": "old"}]
    )
    for _ in range(2):
        import_soundtrack_lines(spark, data_dir, out_dir)
        store_df = warehouse.snapshot("soundtracks_raw").read()
        artists = dict(
            to_sorted_rows(store_df.select("album_id", "album_info.artists"))
        )
        assert (
            artists == {"old": None, "a": ["A"], "b": ["B", "C"], "c": None}
            and store_df.count() == 4
        )
    assert store_df.schema == StructType.fromDDL(schemas.SOUNDTRACKS_RAW)
    rejects_df = warehouse.snapshot("import_rejects").read()
    assert to_sorted_rows(rejects_df.drop("line")) == [
        (5, "no_album_id"),
        (6, "not_an_object"),
    ]


def test_compaction_preserves_first_hit_per_album_and_leaves_no_duplicates(
    spark, data, out_dir, warehouse
):
    total_copies = sum(
        row.copies for row in compact_hit_log(spark, data, out_dir).collect()
    )
    hits_df = read_table(spark, data, "movie_albums")
    compacted_df = warehouse.log("movie_albums").read()
    assert compacted_df.schema == hits_df.schema
    assert_same_rows(
        get_first_hit_per_album(compacted_df), get_first_hit_per_album(hits_df)
    )
    assert deduplicate_hits(compacted_df).count() == compacted_df.count() < total_copies
    assert (
        total_copies + warehouse.log("hits_without_album").read().count()
        == hits_df.count()
    )


def test_dedupe_movies_writes_complete_source_rows(spark, data, out_dir, warehouse):
    deduped_df = dedupe_movies(spark, data, out_dir)
    expected_df = read_table(spark, data, "movies").join(
        deduped_df, "movie_id", "left_semi"
    )
    assert_same_rows(warehouse.snapshot("movies").read(), expected_df)


def test_parsed_responses_preserve_nested_catalog_fields(
    spark, make_data, out_dir, warehouse
):
    albums = TABLES["album_catalog"]
    responses = [
        (n, album["id"], at(), at(), 200, json.dumps(album))
        for n, album in enumerate(albums)
    ]
    parse_album_responses(
        spark,
        make_data(album_responses=[*responses, (-1, "x", at(), at(), 200, "<html>")]),
        out_dir,
    )
    catalog_df = make_df(spark, "album_catalog", albums)
    assert_same_rows(
        warehouse.snapshot("parsed_responses").read().select(*catalog_df.columns),
        catalog_df,
    )
    quarantined_df = warehouse.snapshot("quarantined_responses").read()
    assert to_sorted_rows(quarantined_df.select("outcome", "body")) == [
        ("bad_body", "<html>")
    ]


def test_json_profiling_distinguishes_integers_from_floats_at_any_depth(spark):
    lines = [
        '{"a": [[1, 1.0, 1e2, 123456789012345678901234567890]], "A": {"b": true}}',
        '{"a": null}',
    ]
    lines += ['{"a": NaN}', "[1]", '{"a": 1} x', None]
    assert to_sorted_rows(
        profile_json_fields(make_df(spark, "line string", zip(lines)), "line")
    ) == [
        ("A", "object", 1, 1),
        ("A.b", "boolean", 1, 1),
        ("a", "array", 1, 1),
        ("a", "null", 1, 1),
        ("a[]", "array", 1, 1),
        ("a[][]", "float", 2, 1),
        ("a[][]", "integer", 2, 1),
    ]
