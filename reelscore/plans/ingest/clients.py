"""Resumable ingestion from movie titles into the document store, using the search and album web services."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from reelscore.functions.albums import album_details
from reelscore.functions.text import search_query
from reelscore.operators.joins import lookup_join
from reelscore.operators.merge import upsert
from reelscore.operators.ordered import add_row_number
from reelscore.operators.remote import Client
from reelscore.plans.ingest import service
from reelscore.plans.ingest.enrich import build_documents
from reelscore.plans.ingest.search import (
    append_hits,
    failed_searches,
    get_search_terms,
    search_titles,
)
from reelscore.plans.relations import with_album_id
from reelscore.plans.stores import (
    read_current_documents,
    read_current_table,
    get_document_store,
    get_or_create_hit_log,
)
from reelscore.scratch import checkpoint, stage
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import AppendLog, Warehouse


def log_new_hits(
    search_results: DataFrame, hit_log: AppendLog, warehouse: Warehouse
) -> None:
    """Append each movie's hit to the log exactly once, even if an earlier call was interrupted.

    The hit log has no movie ids, so each batch is first staged with its ids, then appended with a batch number tag,
    and finally marked complete in a progress table. Unlike the tag, that marker survives a rewrite of the log.
    """
    batch_log = warehouse.log("client_hits/batches")
    progress_table = warehouse.snapshot("client_hits/logged")
    batch_log.append_missing(search_results.filter("status = 'stored'"), "movie_id")
    for commit in batch_log.commits()[progress_table.next_number() :]:
        tag = f"client_{commit.number}"
        hits = batch_log.read(commit)
        if (
            tag not in (log_commit.tag for log_commit in hit_log.commits())
            and not hits.isEmpty()
        ):
            append_hits(hits, "movie_id", hit_log, tag)
        progress_table.write(hits.selectExpr("count(*) AS hits"), commit.number)


def get_albums_in_position_range(
    hits: DataFrame, first_position: int, last_position: int | None
) -> DataFrame:
    """Return each ``album_id``, including null, with a hit in the range, and its ``hit_count`` over the whole log.

    Positions are 1-based and both bounds are inclusive.
    """
    hit_keys = with_album_id(hits).select("seq", "album_id")
    in_range = lit(True)
    if first_position > 1 or last_position is not None:
        hit_keys = add_row_number(hit_keys, ["seq"], "position")
        in_range = col("position") >= first_position
        if last_position is not None:
            in_range &= col("position") <= last_position
    albums = hit_keys.groupBy("album_id").agg(
        count("*").alias("hit_count"), bool_or(in_range).alias("wanted")
    )
    return albums.filter("wanted").drop("wanted")


def ingest_through_clients(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    connect_search: Callable[[], Client] | None = None,
    connect_albums: Callable[[], Client] | None = None,
    max_concurrent_calls: int = service.MAX_CONCURRENT_CALLS,
    calls_per_album: int = 3,
    calls_per_query: int = 1,
    calls_per_batch: int = service.CALLS_PER_BATCH,
    first_position: int = 1,
    last_position: int | None = None,
) -> DataFrame:
    """Search for every movie, log its hit, then fetch and upsert the logged albums; return each album's outcome.

    Clients are called as ``client(query=...)`` and ``client(album_id=...)``. If a client is omitted, the stored
    search results or the service log are replayed, and those responses are saved under ``dry_run/``. Reruns skip
    saved calls and log only movies that have no hit yet. The position range limits which albums are fetched.
    """
    if (
        first_position < 1
        or last_position is not None
        and last_position < first_position
    ):
        raise ValueError(
            f"need 1 <= first_position <= last_position, got {first_position} and {last_position}"
        )
    warehouse = Warehouse(spark, out_dir)

    def configure_service(
        connect: Callable[[], Client] | None,
        max_calls: int,
        build_recording: Callable[[], DataFrame],
    ) -> tuple[service.ServiceConfig, Warehouse]:
        limits = max_concurrent_calls, max_calls, calls_per_batch
        if connect:
            return service.ServiceConfig(connect, *limits), warehouse
        return service.ServiceConfig(
            service.make_replay_connector(), *limits, stage(build_recording())
        ), service.get_dry_run_warehouse(warehouse)

    titles = get_search_terms(read_current_table(warehouse, data_dir, "movies"))
    # Checkpoint the titles because every search step scans them and the movie source may be slow.
    titles = checkpoint(titles)
    queries = titles.select(search_query("search_term")).distinct()
    search_config, search_warehouse = configure_service(
        connect_search,
        calls_per_query,
        lambda: service.build_search_recording(
            queries, read_table(spark, data_dir, "search_results")
        ),
    )
    album_config, album_warehouse = configure_service(
        connect_albums,
        calls_per_album,
        lambda: service.build_lookup_recording(
            read_table(spark, data_dir, "album_responses"), calls_per_album
        ),
    )

    search_results = checkpoint(
        search_titles(
            titles,
            service.fetch_search_results(queries, search_config, search_warehouse),
        )
    )
    _write_failed_titles(
        search_results, search_warehouse.snapshot("query_rejects").read(), warehouse
    )
    hit_log = get_or_create_hit_log(warehouse, data_dir)
    log_new_hits(search_results, hit_log, warehouse)

    hits = with_album_id(hit_log.read())
    albums = checkpoint(
        get_albums_in_position_range(hits, first_position, last_position)
    )
    fetched_albums = service.fetch_albums(
        service.get_logged_album_ids(albums), album_config, album_warehouse
    )
    details = fetched_albums.filter("outcome = 'found'").select(
        "album_id", album_details()
    )
    documents = build_documents(hits, details).drop("seq")
    stored_documents = get_document_store(warehouse).write(
        upsert(read_current_documents(warehouse, data_dir), documents, "album_id")
    )

    document_fields = stored_documents.select(
        "album_id",
        "movie_title",
        "note",
        "album_details.name",
        "album_details.popularity",
    )
    outcomes = fetched_albums.selectExpr("album_id", "call_no AS calls", "outcome")
    return albums.join(outcomes, "album_id").join(document_fields, "album_id", "left")


def _write_failed_titles(
    search_results: DataFrame, failed_queries: DataFrame, warehouse: Warehouse
) -> None:
    failed_titles = failed_searches(search_results).select(
        "*", search_query("search_term")
    )
    with_errors = lookup_join(
        failed_titles,
        failed_queries.select("query", "error"),
        "query",
        "left",
        salt_by="movie_id",
    )
    rejects = with_errors.selectExpr(
        "movie_id",
        "search_term",
        "IF(error IS NULL, status, 'error') AS status",
        "coalesce(error, reason) AS reason",
    )
    warehouse.snapshot("failed_searches").write(rejects)
