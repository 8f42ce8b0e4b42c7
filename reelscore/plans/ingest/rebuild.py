"""Rebuild the clean soundtrack table from the movie list in a single resumable run."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelscore.plans.ingest.enrich import (
    build_documents,
    get_catalog_details,
    find_rejected_hits,
)
from reelscore.plans.ingest.search import (
    failed_searches,
    build_log_entries,
    get_search_terms,
    search_titles,
)
from reelscore.plans.relations import flatten_documents
from reelscore.plans.stores import get_document_store, get_hit_log
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir, as_inputs, check_inputs, read_tables
from reelscore.sources.runs import StagedRun
from reelscore.sources.tables import Warehouse

INPUT_TABLES = ("movies", "search_results", "album_catalog")


def rebuild_soundtracks(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh that searches, enriches and cleans the soundtracks of all movies.

    Writes new versions of the hit log, the document store and the clean table to the output directory. Curator
    notes from previous versions are not preserved. An interrupted run resumes from its first incomplete stage.
    """
    inputs = as_inputs(data_dir, warehouse=out_dir)
    check_inputs(spark, inputs, INPUT_TABLES)
    movies, search_results, catalog = read_tables(spark, inputs, *INPUT_TABLES)
    warehouse = Warehouse(spark, out_dir)
    hit_log = get_hit_log(warehouse)
    store = get_document_store(warehouse)
    clean_table = warehouse.snapshot("soundtracks")
    search_rejects, enrichment_rejects = (
        warehouse.snapshot(f"rebuild/{step}_rejects")
        for step in ("search", "enrichment")
    )
    details = get_catalog_details(catalog)

    @cache
    def get_searches() -> DataFrame:
        # The log starts empty, so movie IDs can be used as its sequence numbers.
        return checkpoint(
            search_titles(get_search_terms(movies), search_results)
        ).withColumn("seq", col("movie_id"))

    run = StagedRun(warehouse, "rebuild")
    run.stage(
        "search_rejects", lambda: search_rejects.write(failed_searches(get_searches()))
    )
    run.stage(
        "movie_albums",
        lambda: hit_log.append(
            build_log_entries(get_searches()), max(hit_log.next_number(), 1), "full"
        ),
    )
    run.stage(
        "enrichment_rejects",
        lambda: enrichment_rejects.write(find_rejected_hits(hit_log.read(), details)),
    )
    run.stage(
        "soundtracks_raw",
        lambda: store.write(_build_initial_store(hit_log.read(), details)),
    )
    run.stage("soundtracks", lambda: clean_table.write(flatten_documents(store.read())))
    run.finish()
    return clean_table.read()


def _build_initial_store(hits: DataFrame, details: DataFrame) -> DataFrame:
    return (
        build_documents(hits, details)
        .drop("seq")
        .withColumn("note", lit(None).cast("string"))
    )
