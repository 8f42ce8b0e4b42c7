"""Join logged hits to their catalog details and upsert the resulting documents into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from reelscore.concurrency import run_concurrently
from reelscore.functions.albums import album_details, album_info, owner_title
from reelscore.operators.joins import lookup_join
from reelscore.operators.merge import upsert
from reelscore.operators.ranking import first_per_group
from reelscore.plans.relations import with_album_id
from reelscore.plans.stores import (
    read_current_documents,
    read_current_hits,
    read_current_table,
    get_document_store,
)
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import Warehouse


def get_first_hit_per_album(hits: DataFrame) -> DataFrame:
    """Deduplicate hits by album, keeping the earliest, so each album is assigned to the first title that matched it."""
    return first_per_group(
        with_album_id(hits).filter("album_id IS NOT NULL"), ["album_id"], ["seq"]
    )


def get_catalog_details(catalog: DataFrame) -> DataFrame:
    """Project the catalog to ``album_id`` and ``album_details``."""
    return catalog.select(col("id").alias("album_id"), album_details())


def read_current_details(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Read album details from the ``fetched_albums`` table, falling back to the catalog if it does not exist."""
    fetched_table = warehouse.snapshot("fetched_albums")
    if fetched_table.exists():
        return fetched_table.read().select("album_id", album_details())
    return get_catalog_details(read_current_table(warehouse, data_dir, "album_catalog"))


def assemble_documents(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join hits to their album ``details`` to build one document per hit, keeping the hit's ``seq``."""
    hit_fields = with_album_id(hits).select(
        "album_id", "seq", owner_title().alias("movie_title"), album_info("raw_data")
    )
    return hit_fields.join(details, "album_id")


def build_documents(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Build one document per logged album that has ``details``, using the album's earliest hit."""
    return assemble_documents(get_first_hit_per_album(hits), details)


def find_rejected_hits(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Return the hits that have no album id or no matching ``details``, with the rejection ``reason``."""
    known_albums = details.selectExpr("album_id", "true AS known")
    joined = lookup_join(
        with_album_id(hits), known_albums, "album_id", "left", salt_by="seq"
    )
    reason = "IF(album_id IS NULL, 'no_id', 'no_details') AS reason"
    return joined.filter("known IS NULL").selectExpr(
        "seq", "search_term", "album_id", reason
    )


def find_refresh_rejects(
    hits: DataFrame, catalog: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the logged or stored album ids that cannot be enriched. Hits without an id are grouped into one row."""
    logged_hits = with_album_id(hits).select("album_id", "seq", "search_term")
    requested_albums = (
        logged_hits.unionByName(documents.select("album_id"), allowMissingColumns=True)
        .groupBy("album_id")
        .agg(
            count("seq").alias("hit_count"),
            F.min("seq").alias("first_seq"),
            min_by("search_term", "seq").alias("search_term"),
        )
    )
    reason = expr(
        "CASE WHEN album_id IS NULL THEN 'no_id' WHEN hit_count = 0 THEN 'no_hit'"
        " WHEN id IS NULL THEN 'no_details' END"
    )
    return (
        requested_albums.join(catalog.select("id"), expr("id = album_id"), "left")
        .select(
            "album_id", reason.alias("reason"), "hit_count", "first_seq", "search_term"
        )
        .filter("reason IS NOT NULL")
    )


def enrich_store(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Upsert documents for all logged albums, and return the store read back with each row's upsert ``action``."""
    hits = read_current_hits(warehouse, data_dir)
    details = read_current_details(warehouse, data_dir)

    def upsert_documents() -> DataFrame:
        documents = build_documents(hits, details).drop("seq")
        merged = checkpoint(
            upsert(
                read_current_documents(warehouse, data_dir),
                documents,
                "album_id",
                "action",
            )
        )
        stored_documents = get_document_store(warehouse).write(merged.drop("action"))
        return stored_documents.join(merged.select("album_id", "action"), "album_id")

    skips_table = warehouse.snapshot("enrichment_skips")
    return run_concurrently(
        warehouse.spark,
        upsert_documents,
        lambda: skips_table.write(find_rejected_hits(hits, details)),
    )[0]


def enrich_albums(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert a document for every logged album into the store, and return the action taken for each document.

    The upsert preserves a curator's ``note``. Hits that cannot be enriched are written to ``enrichment_skips``.
    """
    return enrich_store(Warehouse(spark, out_dir), data_dir).selectExpr(
        "album_id",
        "action",
        "movie_title",
        "album_info.album_name",
        "album_info.total_tracks",
        "album_info.spotify_url",
        "array_size(album_info.artists) AS artist_count",
        "album_details.type",
        "album_details.popularity",
        "album_details.label",
        "note",
    )


def enrichment_rejects(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the album ids that a full refresh of the store would skip, with the rejection reason."""
    warehouse = Warehouse(spark, out_dir)
    catalog = read_current_table(warehouse, data_dir, "album_catalog")
    rejects = find_refresh_rejects(
        read_current_hits(warehouse, data_dir),
        catalog,
        read_current_documents(warehouse, data_dir),
    )
    return warehouse.snapshot("enrichment_rejects").write(rejects)
