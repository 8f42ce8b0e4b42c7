"""Restartable pipeline that refreshes the stores and all genre reports."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.plans.cleaning.duplicates import compact_hit_log, dedupe_movies
from reelscore.plans.cleaning.soundtracks import clean_soundtracks
from reelscore.plans.genres.report import write_report
from reelscore.plans.ingest.enrich import enrich_store
from reelscore.plans.ingest.search import search_pending_titles
from reelscore.plans.stores import read_current_hits, read_current_tables
from reelscore.sources.inputs import DataDir, as_inputs, check_inputs, read_table
from reelscore.sources.runs import StagedRun
from reelscore.sources.tables import Warehouse


def refresh_dashboard(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    search_batches: int = 1,
) -> DataFrame:
    """Deduplicate movies and hits, search for missing titles, enrich, clean and report, in sequential stages.

    Movies and genres are reloaded from their sources on every run; the input hit log and document store only seed the
    output directory. An interrupted run resumes at its first incomplete stage. Returns the report summary with each
    genre's movie-soundtrack pair count and its top composer's mention count.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = as_inputs(data_dir, warehouse=None)
    inputs = as_inputs(
        inputs,
        sources={
            name: inputs.source(name) for name in ("movies", "genres", *inputs.sources)
        },
    )
    check_inputs(spark, inputs, ["movies", "genres", "album_catalog"])
    check_inputs(
        spark,
        as_inputs(inputs, warehouse=out_dir),
        ["search_results", "movie_albums", "soundtracks_raw"],
    )

    def run_search() -> DataFrame:
        search_pending_titles(warehouse, inputs, search_batches, retry_rejected=True)
        return read_current_hits(warehouse, inputs)

    def run_report() -> DataFrame:
        movies, genres = read_current_tables(warehouse, inputs, "movies", "genres")
        return write_report(
            movies, warehouse.snapshot("soundtracks").read(), genres, warehouse
        )

    run = StagedRun(warehouse, "refresh")
    run.stage(
        "genres",
        lambda: warehouse.snapshot("genres").write(read_table(spark, inputs, "genres")),
    )
    run.stage("kept_movies", lambda: dedupe_movies(spark, inputs, warehouse.folder))
    run.stage(
        "compacted_hits", lambda: compact_hit_log(spark, inputs, warehouse.folder)
    )
    run.stage("logged_hits", run_search)
    run.stage("documents", lambda: enrich_store(warehouse, inputs))
    run.stage("soundtracks", lambda: clean_soundtracks(spark, inputs, warehouse.folder))
    run.stage("report", run_report)
    run.finish()

    summary, track_averages, composers = (
        warehouse.snapshot(f"report/{name}").read()
        for name in ("summary", "track_average", "composers")
    )
    return (
        summary.join(
            track_averages.select("genre_id", "pair_count"), "genre_id", "left"
        )
        .join(
            composers.filter("rank = 1").selectExpr(
                "genre_id", "count AS top_composer_count"
            ),
            "genre_id",
            "left",
        )
        .select(*summary.columns, "pair_count", "top_composer_count")
    )
