from pathlib import Path

import pytest

from reelscore.cli import build_parser, main
from reelscore.jobs import all_jobs
from reelscore.plans.ingest.batches import enrichment_ledger
from tests.support import at, to_sorted_rows, write_table


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in job_docs
    ] == []


def test_passes_options_to_job_and_saves_result(data_root, out_dir, warehouse, capsys):
    options = ["--genre-id", "12", "--composer-count", "2"]
    main(
        [
            "top_composers",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            out_dir,
            *options,
        ]
    )
    assert to_sorted_rows(
        warehouse.snapshot("top_composers").read().select("genre_id", "rank")
    ) == [(12, 1), (12, 2)]
    assert "Composer" in capsys.readouterr().out


def test_passes_output_dir_to_job_that_writes_tables(data_root, out_dir, warehouse):
    main(
        [
            "rebuild_soundtracks",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            out_dir,
            "--show",
            "0",
        ]
    )
    assert warehouse.snapshot("soundtracks").read().count() > 0


def test_invalid_parameter_exits_with_error_message(spark, data_root, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "titles_by_date",
                "--input",
                str(data_root / "sf0.001"),
                "--start",
                "yesterday",
            ]
        )
    assert "yyyy-MM-dd" in capsys.readouterr().err


def test_follow_command_streams_from_input_dir(tmp_path, out_dir, warehouse):
    write_table(
        tmp_path / "inbox" / "1.parquet",
        "movies",
        [{"genre_ids": [7], "fetched_at": at()}],
    )
    path_args = [
        "--input",
        str(tmp_path),
        "--output",
        out_dir,
        "--inboxes",
        str(tmp_path / "inbox"),
    ]
    main(["follow", "--job", "genre_stats_keeper", *path_args])
    assert warehouse.snapshot("genre_stats_keeper/figures").read().first().genre_id == 7


def test_resume_enrichment_respects_offset_and_batch_limits(
    data_root, out_dir, warehouse
):
    batch_args = ["--offset", "10", "--batch-size", "30", "--max-batches", "1"]
    main(
        [
            "resume_enrichment",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            out_dir,
            *batch_args,
        ]
    )
    assert to_sorted_rows(
        enrichment_ledger(warehouse, 10, 30)
        .read()
        .select("first_position", "last_position")
    ) == [(11, 40)]


def test_source_option_reads_table_from_custom_source(tmp_path, out_dir, warehouse):
    (tmp_path / "movies.json").write_text(
        '[\n{"movie_id": 1, "genre_ids": [7], "release_date": "2001-02-03"}\n]'
    )
    source_args = [
        "--source",
        "movies",
        "json",
        str(tmp_path / "movies.json"),
        "multiLine=true",
    ]
    main(["genre_timeline", *source_args, "--output", out_dir])
    assert to_sorted_rows(warehouse.snapshot("genre_timeline").read()) == [
        (7, 2001, None, None, 1)
    ]
