"""Archive albums that were removed from the catalog so that their titles can be searched again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from reelscore.concurrency import run_concurrently
from reelscore.functions.text import has_text
from reelscore.operators.joins import lookup_join
from reelscore.operators.ranking import first_per_group
from reelscore.plans.relations import flatten_documents, with_album_id
from reelscore.plans.stores import (
    read_current_tables,
    get_document_store,
    get_hit_log,
    rewrite_hit_log,
)
from reelscore.scratch import stage
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse


def find_withdrawn_album_ids(
    hits: DataFrame, documents: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each ``album_id`` in the hit log or document store that is missing from the catalog."""
    referenced_ids = (
        with_album_id(hits)
        .select("album_id")
        .union(documents.select("album_id"))
        .dropna()
        .distinct()
    )
    return referenced_ids.join(catalog, expr("album_id = id"), "left_anti")


def reopened_titles(archived_hits: DataFrame, remaining_hits: DataFrame) -> DataFrame:
    """Return each non-empty ``search_term`` that appears in the archived hits but not in the remaining hits."""
    archived_terms, remaining_terms = (
        hits.select("search_term").distinct()
        for hits in (archived_hits, remaining_hits)
    )
    return archived_terms.filter(has_text("search_term")).join(
        remaining_terms, "search_term", "left_anti"
    )


def summarize_archive(
    hits: DataFrame, documents: DataFrame, reopened: DataFrame
) -> DataFrame:
    """Return one summary row per archived album, using the latest document if it was retired more than once."""
    term_counts = with_album_id(hits).groupBy("album_id", "search_term").count()
    album_counts = (
        lookup_join(
            term_counts,
            reopened.withColumn("reopened", lit(True)),
            "search_term",
            "left",
            salt_by="album_id",
        )
        .groupBy("album_id")
        .agg(
            F.sum("count").alias("removed_hits"),
            count("reopened").alias("reopened_titles"),
        )
    )
    latest_documents = first_per_group(documents, ["album_id"], [desc("store_version")])
    return album_counts.join(latest_documents, "album_id", "full").selectExpr(
        "album_id",
        "coalesce(removed_hits, 0) AS removed_hits",
        "store_version IS NOT NULL AS had_document",
        "movie_title",
        "note",
        "coalesce(reopened_titles, 0) AS reopened_titles",
    )


def retire_withdrawn_albums(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Archive the hits and documents of albums missing from the catalog and return a summary of the archive.

    Rows are deleted from the hit log and the document store last, which makes the job resumable and idempotent:
    a restart finds all outstanding work while either holds a withdrawn album, and writes nothing once neither does.
    """
    warehouse = Warehouse(spark, out_dir)
    hits, documents, catalog = read_current_tables(
        warehouse, data_dir, "movie_albums", "soundtracks_raw", "album_catalog"
    )
    hit_archive = warehouse.log("archive/movie_albums")
    document_archive = warehouse.log("archive/soundtracks_raw")
    store = get_document_store(warehouse)
    reopened_table = warehouse.snapshot("reopened_titles")

    withdrawn_ids = stage(find_withdrawn_album_ids(hits, documents, catalog))
    if not (
        withdrawn_ids.isEmpty()
        and all(
            table.exists() for table in (get_hit_log(warehouse), store, reopened_table)
        )
    ):
        withdrawn_hits, active_hits = (
            lookup_join(
                with_album_id(hits), withdrawn_ids, "album_id", how, salt_by="seq"
            ).select(hits.columns)
            for how in ("left_semi", "left_anti")
        )
        withdrawn_docs, active_docs = (
            documents.join(withdrawn_ids, "album_id", how)
            for how in ("left_semi", "left_anti")
        )
        if document_archive.exists():
            withdrawn_docs = withdrawn_docs.subtract(
                document_archive.read().select(documents.columns)
            )
        run_concurrently(
            spark,
            lambda: hit_archive.append_missing(withdrawn_hits, "seq", "searched_at"),
            lambda: document_archive.append(
                withdrawn_docs.withColumn("store_version", lit(store.next_number()))
            ),
        )
        warehouse.publish(soundtracks=flatten_documents(active_docs))
        reopened_table.write(reopened_titles(hit_archive.read(), active_hits))
        run_concurrently(
            spark,
            lambda: store.write(active_docs),
            lambda: rewrite_hit_log(warehouse, data_dir, active_hits),
        )
    return summarize_archive(
        hit_archive.read(), document_archive.read(), reopened_table.read()
    )
