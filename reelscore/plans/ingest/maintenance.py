"""Ad hoc maintenance jobs for the hit log and the document store."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.operators.merge import upsert
from reelscore.plans.ingest.enrich import read_current_details
from reelscore.plans.ingest.search import (
    failed_searches,
    search_and_log,
    get_search_terms,
    search_titles,
)
from reelscore.plans.stores import (
    read_current_documents,
    read_current_tables,
    get_document_store,
    get_or_create_hit_log,
)
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse


def search_all_again(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append the current top hit for every distinct title to the hit log and return the appended hits."""
    warehouse = Warehouse(spark, out_dir)
    movies, search_results = read_current_tables(
        warehouse, data_dir, "movies", "search_results"
    )
    titles = get_search_terms(movies).select("search_term").distinct()
    hit_log = get_or_create_hit_log(warehouse, data_dir)
    reject_log = warehouse.log("search_rejects")
    return (
        search_and_log(titles, "search_term", search_results, hit_log, reject_log)
        .filter("status = 'stored'")
        .drop("status")
    )


def quarantine_failed_searches(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the movies whose search currently returns no valid hit, along with the failure reason."""
    warehouse = Warehouse(spark, out_dir)
    movies, search_results = read_current_tables(
        warehouse, data_dir, "movies", "search_results"
    )
    failures = failed_searches(search_titles(get_search_terms(movies), search_results))
    return warehouse.snapshot("failed_searches").write(failures)


def refresh_album_details(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert the current catalog details into the stored documents, leaving all other fields unchanged."""
    warehouse = Warehouse(spark, out_dir)
    documents = read_current_documents(warehouse, data_dir)
    details = read_current_details(warehouse, data_dir).join(
        documents, "album_id", "left_semi"
    )
    refreshed = get_document_store(warehouse).write(
        upsert(documents, details, "album_id")
    )
    return refreshed.select(
        "album_id",
        "movie_title",
        "album_details.popularity",
        "album_details.label",
        "note",
    )
