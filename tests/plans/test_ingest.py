"""Tests for ingest job outputs, rerun behavior and crash recovery."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from reelscore.plans.cleaning.duplicates import compact_hit_log
from reelscore.plans.cleaning.soundtracks import clean_soundtracks
from reelscore.plans.ingest.batches import (
    enrich_pending_batches,
    enrichment_ledger,
    resume_enrichment,
)
from reelscore.plans.ingest.enrich import enrich_albums
from reelscore.plans.ingest.movie_files import load_movie_files
from reelscore.plans.ingest.rebuild import rebuild_soundtracks
from reelscore.plans.ingest.retirement import retire_withdrawn_albums
from reelscore.plans.ingest.search import (
    backfill_album_search,
    collect_albums,
    search_pending_titles,
)
from reelscore.plans.stores import read_current_hits, get_document_store
from reelscore.plans.views.albums import hit_batches
from reelscore.sources import schemas
from reelscore.sources.inputs import InputError, read_table
from reelscore.sources.tables import Warehouse
from tests.support import assert_same_rows, at, query_duckdb, to_sorted_rows


def album(album_id, **fields):
    return {"id": album_id, "name": f"Album {album_id}", **fields}


@pytest.fixture
def data(make_data):
    titles = ["Alpha", "New", "New", "Silent", "Broken"]
    hits = [
        ("Alpha", album("a1", artists=[{"name": "Ann"}, None])),
        ("Beta", album("a1")),
        (None, album("a2")),
    ]
    hits += [("Gamma", album("a9")), ("Delta", None)]
    results = [
        ("Alpha", 1, album("a1")),
        ("New", 2, album("a3", total_tracks=7)),
        ("New", 2, None),
    ]
    results += [("Broken", 1, None)]
    return make_data(
        movies=[
            {"movie_id": i, "title": title, "release_date": "2025-01-01"}
            for i, title in enumerate(titles)
        ],
        search_results=[
            (f"{title} Movie Sound Track", rank, album_data)
            for title, rank, album_data in results
        ],
        movie_albums=[
            (seq, term, album_data, at())
            for seq, (term, album_data) in enumerate(hits, 1)
        ],
        album_catalog=[
            album(f"a{i}", album_type="single", popularity=i) for i in (1, 2, 3)
        ],
        soundtracks_raw=[
            ("a1", "Old", {"total_tracks": 9}, {"label": "Old"}, "by hand"),
            ("a7", "Lone", None, None, None),
        ],
    )


def test_collect_albums_appends_on_each_run_and_preserves_existing_rows(
    spark, data, out_dir, warehouse
):
    first_run, second_run = (
        to_sorted_rows(collect_albums(spark, data, out_dir)) for _ in range(2)
    )
    assert [row[2] for row in first_run] == [
        "stored",
        "stored",
        "stored",
        "no_hit",
        "error",
    ]
    seq_numbers = [row[4] for row in first_run + second_run if row[4] is not None]
    assert (
        seq_numbers == sorted(set(seq_numbers))
        and seq_numbers[0] > 5
        and len(seq_numbers) == 6
    )

    hits_df = read_current_hits(warehouse, data)
    assert_same_rows(
        hits_df.filter("seq <= 5"), read_table(spark, data, "movie_albums")
    )
    assert (
        hits_df.filter(
            "seq > 5 AND raw_data.total_tracks = 7 AND searched_at IS NOT NULL"
        ).count()
        == 4
    )
    assert {
        row.search_term for row in warehouse.log("search_rejects").read().collect()
    } == {"Silent", "Broken"}


def test_invalid_date_bound_raises_before_any_write(spark, data, out_dir):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        collect_albums(spark, data, out_dir, end="2025-1-2")
    assert not Path(out_dir).exists()


def test_backfill_logs_each_title_once_after_partial_run_and_crash(
    spark, data_root, out_dir, warehouse, crash_before
):
    data_dir = str(data_root / "sf0.01")
    existing_df = read_table(spark, data_dir, "movie_albums")
    assert search_pending_titles(warehouse, data_dir, batches=3, max_batches=1) == 1
    with crash_before("movie_albums"):
        search_pending_titles(warehouse, data_dir, batches=3)
    remaining_df = backfill_album_search(spark, data_dir, out_dir)

    added_df = read_current_hits(warehouse, data_dir).join(
        existing_df, "seq", "left_anti"
    )
    assert_same_rows(
        added_df.select("search_term", "raw_data.id"),
        query_duckdb(data_dir, "FROM unlogged_top_hits"),
    )
    assert (
        0
        < remaining_df.count()
        < added_df.count()
        == added_df.select("seq").distinct().count()
    )
    assert backfill_album_search(spark, data_dir, out_dir).isEmpty()
    rejects_df = warehouse.log("backfill_rejects").read()
    assert 0 < rejects_df.count() == rejects_df.distinct().count()


def test_backfill_retries_rejected_titles_only_when_requested(
    spark, make_data, out_dir, warehouse
):
    movies = [{"movie_id": 1, "title": "Late"}]
    search_pending_titles(warehouse, make_data(movies=movies), batches=1)
    updated_data_dir = make_data(
        movies=movies, search_results=[("Late Movie Sound Track", 1, album("a1"))]
    )
    assert search_pending_titles(warehouse, updated_data_dir, batches=1) == 0
    assert to_sorted_rows(
        backfill_album_search(spark, updated_data_dir, out_dir, retry_rejected=True)
    ) == [("Late", "a1", 1)]


def test_enrichment_upserts_albums_preserves_notes_and_is_idempotent(
    spark, data, out_dir, warehouse
):
    report_df = enrich_albums(spark, data, out_dir).select(
        "album_id", "action", "movie_title", "total_tracks", "note"
    )
    assert to_sorted_rows(report_df) == [
        ("a1", "updated", "Alpha", None, "by hand"),
        ("a2", "inserted", "UNKNOWN TITLE", None, None),
        ("a7", "kept", "Lone", None, None),
    ]
    store_df = warehouse.snapshot("soundtracks_raw").read()
    assert store_df.schema == StructType.fromDDL(schemas.SOUNDTRACKS_RAW)
    assert dict(to_sorted_rows(store_df.select("album_id", "album_info.artists"))) == {
        "a1": ["Ann", None],
        "a2": [],
        "a7": None,
    }
    skipped_df = warehouse.snapshot("enrichment_skips").read()
    assert to_sorted_rows(skipped_df.select("seq", "reason")) == [
        (4, "no_details"),
        (5, "no_id"),
    ]

    enrich_albums(spark, data, out_dir)
    assert_same_rows(get_document_store(warehouse).read(), store_df)


def test_jobs_read_upstream_output_from_shared_output_dir(spark, data, out_dir):
    collect_albums(spark, data, out_dir)
    enrich_albums(spark, data, out_dir)
    assert ("a3", "New", 3, 7, "", 0) in to_sorted_rows(
        clean_soundtracks(spark, data, out_dir)
    )


def test_resumed_batch_enrichment_matches_single_run(
    spark, data, out_dir, warehouse, crash_before, tmp_path
):
    with crash_before("soundtracks_raw"):
        enrich_pending_batches(warehouse, data, batch_size=2)
    with crash_before("enrichment_ledger"):
        enrich_pending_batches(warehouse, data, batch_size=2, max_batches=1)
    assert not enrichment_ledger(warehouse, batch_size=2).exists()

    ledger_df = resume_enrichment(spark, data, out_dir, batch_size=2)
    assert to_sorted_rows(ledger_df) == [
        (1, 1, 2, 1, 2, 1, 1, 0),
        (2, 3, 4, 3, 4, 1, 0, 1),
        (3, 5, 5, 5, 5, 0, 0, 1),
    ]
    single_run_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    enrich_albums(spark, data, single_run_warehouse.folder)
    assert_same_rows(
        get_document_store(warehouse).read(),
        get_document_store(single_run_warehouse).read(),
    )

    commits_before = get_document_store(warehouse).commits()
    enrich_pending_batches(warehouse, data, batch_size=2)
    assert get_document_store(warehouse).commits() == commits_before


def test_batch_skips_albums_first_seen_before_offset(data, warehouse):
    enrich_pending_batches(warehouse, data, offset=1, batch_size=2, max_batches=1)
    assert to_sorted_rows(
        enrichment_ledger(warehouse, offset=1, batch_size=2).read()
    ) == [(1, 2, 3, 2, 3, 1, 1, 0)]
    titles = dict(
        to_sorted_rows(
            get_document_store(warehouse).read().select("album_id", "movie_title")
        )
    )
    assert titles == {"a1": "Old", "a2": "UNKNOWN TITLE", "a7": "Lone"}


def test_batches_do_not_overlap_after_batch_size_change_or_compaction(
    spark, data, out_dir
):
    def run_and_get_batch_ranges(batch_size):
        return [
            row[:3]
            for row in to_sorted_rows(
                resume_enrichment(
                    spark, data, out_dir, batch_size=batch_size, max_batches=9
                )
            )
        ]

    assert run_and_get_batch_ranges(2) == [(1, 1, 2), (2, 3, 4), (3, 5, 5)]
    assert run_and_get_batch_ranges(3) == [(1, 1, 3), (2, 4, 5)]
    compact_hit_log(spark, data, out_dir)
    assert run_and_get_batch_ranges(2) == [(1, 1, 2), (2, 3, 4)]


def test_hit_batches_respects_offset_and_end(spark, data):
    assert to_sorted_rows(
        hit_batches(spark, data, offset=1, end=3).select("position")
    ) == [(2,), (3,)]


def test_sequence_numbers_are_not_reused_after_compaction(spark, data, out_dir):
    compact_hit_log(spark, data, out_dir)
    assert to_sorted_rows(backfill_album_search(spark, data, out_dir, batches=1)) == [
        ("New", "a3", 6)
    ]


def test_retirement_recovers_from_crash_before_each_write_and_is_idempotent(
    spark, data, out_dir, warehouse, crash_before
):
    for table in ("archive/soundtracks_raw", "reopened_titles", "out/movie_albums"):
        with crash_before(table):
            retire_withdrawn_albums(spark, data, out_dir)
    expected = [("a7", 0, True, "Lone", None, 0), ("a9", 1, False, None, None, 1)]
    assert to_sorted_rows(retire_withdrawn_albums(spark, data, out_dir)) == expected
    for name in ("movie_albums", "soundtracks_raw"):
        archived_df = warehouse.log(f"archive/{name}").read().drop("store_version")
        assert_same_rows(
            read_table(spark, out_dir, name).union(archived_df),
            read_table(spark, data, name),
        )
    assert to_sorted_rows(warehouse.snapshot("reopened_titles").read()) == [("Gamma",)]
    assert to_sorted_rows(
        warehouse.snapshot("soundtracks").read().select("album_id")
    ) == [("a1",)]

    files_before = set(Path(out_dir).rglob("*"))
    assert to_sorted_rows(retire_withdrawn_albums(spark, data, out_dir)) == expected
    assert set(Path(out_dir).rglob("*")) == files_before


def test_rebuild_resumes_from_first_incomplete_stage(
    spark, data, out_dir, warehouse, crash_before
):
    hit_log = warehouse.log("movie_albums")
    with crash_before("soundtracks_raw"):
        rebuild_soundtracks(spark, data, out_dir)
    commits_after_search = hit_log.commits()

    expected = [("a1", "Alpha", 1, None, "", 0), ("a3", "New", 3, 7, "", 0)]
    assert to_sorted_rows(rebuild_soundtracks(spark, data, out_dir)) == expected
    assert hit_log.commits() == commits_after_search
    expected_counts = {
        "search_rejects": 2,
        "movie_albums": 3,
        "enrichment_rejects": 0,
        "soundtracks_raw": 2,
        "soundtracks": 2,
    }
    assert (
        warehouse.snapshot("rebuild/row_counts").read().first().asDict()
        == expected_counts
    )

    assert to_sorted_rows(rebuild_soundtracks(spark, data, out_dir)) == expected
    assert len(hit_log.commits()) == 2
    assert to_sorted_rows(clean_soundtracks(spark, data, out_dir)) == expected


def test_rebuild_validates_inputs_before_writing(spark, tmp_path, out_dir):
    with pytest.raises(InputError):
        rebuild_soundtracks(spark, str(tmp_path), out_dir)
    assert not Path(out_dir).exists()


def test_load_movie_files_flags_invalid_rows_and_partitions_by_year(
    spark, tmp_path, out_dir, warehouse
):
    valid_movie = {
        "title": "Alpha",
        "genre_ids": [0],
        "release_date": "2001-05-01",
        "vote_average": 7,
        "vote_count": 1,
    }
    invalid_movie = {**valid_movie, "genre_ids": [0, None, 5], "release_date": "TBA"}
    lines = [
        json.dumps({"movie_id": movie_id, **movie})
        for movie_id, movie in enumerate([valid_movie, invalid_movie, {}])
    ]
    (tmp_path / "movies.json").write_text("\n".join([*lines, "cut off {"]))
    (tmp_path / "genres.json").write_text(
        '{"doc_id": 1, "genres": [{"id": 0, "name": "Zero"}]}\n[]'
    )

    loaded_df = load_movie_files(
        spark, str(tmp_path / "movies.json"), str(tmp_path / "genres.json"), out_dir
    )
    assert to_sorted_rows(loaded_df.select("movie_id", "release_year", "problems")) == [
        (0, 2001, ""),
        (1, None, "bad_date,unknown_genre"),
        (2, None, "no_title,no_date,no_genre,no_rating"),
    ]
    assert list(Path(out_dir).glob("movies/*/release_year=2001"))
    assert to_sorted_rows(warehouse.snapshot("unreadable_lines").read()) == [
        ("genres", "[]"),
        ("movies", "cut off {"),
    ]
