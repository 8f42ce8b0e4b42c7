import json

import pytest

from reelscore.sources.inputs import InputError, check_inputs, read_collection
from reelscore.sources.jsonlines import export_json_lines, read_json_lines
from reelscore.sources.schemas import MOVIES, TABLES
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, at, make_df, to_sorted_rows


def test_sample_tables_match_declared_schemas(spark, data_root):
    check_inputs(spark, str(data_root / "sf0.001"), TABLES)


def test_all_schema_errors_are_reported_together(spark, tmp_path):
    invalid_df = make_df(
        spark, "query string, rank string, album struct<id:string>, extra int", []
    )
    invalid_df.write.parquet(str(tmp_path / "search_results.parquet"))
    with pytest.raises(InputError) as exc_info:
        check_inputs(spark, str(tmp_path), ["movies", "search_results"])
    for message in (
        "movies cannot be read",
        "rank is string, expected int",
        "album.name is missing",
    ):
        assert message in str(exc_info.value)
    assert "extra" not in str(exc_info.value)


@pytest.mark.parametrize("fmt", ["json", "orc", "parquet"])
def test_read_collection_infers_nested_schema(spark, out_dir, fmt):
    make_df(spark, "genres", [(1, [{"id": 12, "name": "Adventure"}])]).write.format(
        fmt
    ).save(out_dir)
    assert to_sorted_rows(
        read_collection(spark, fmt, out_dir).select("genres.name")
    ) == [(["Adventure"],)]


def test_json_lines_round_trip(spark, warehouse, settings):
    settings({"spark.sql.session.timeZone": "America/St_Johns"})
    precision_row = {
        "movie_id": 1000,
        "title": "\r \x00",
        "popularity": 0.1 + 0.2,
        "fetched_at": at(microseconds=1),
    }
    movies = make_df(
        spark, "movies", [*make_edge_case_tables()["movies"], precision_row]
    )
    export = export_json_lines(movies, warehouse, "movies", keep_nulls=False)
    loaded = read_json_lines(spark, export.current_path(), MOVIES)
    assert_same_rows(
        loaded.filter("unreadable_line IS NULL").drop("unreadable_line"), movies
    )


def test_malformed_lines_are_preserved_as_raw_text(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    malformed = [
        '{"movie_id": 2',
        '{"movie_id": "three"}',
        '{"movie_id": 4} {"movie_id": 5}',
        "[]",
        '{"genre_ids": 1}',
    ]
    (tmp_path / "movies.json").write_text(
        "\n".join([json.dumps({"movie_id": 1}), "", *malformed])
    )
    loaded = read_json_lines(spark, str(tmp_path), MOVIES)
    assert_same_rows(
        loaded.select("unreadable_line"), [(None,), *((line,) for line in malformed)]
    )
