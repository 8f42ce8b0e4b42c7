"""Search for an album for each movie title and log the hits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    expr,
    floor,
    isnull,
)

from reelscore.concurrency import run_concurrently
from reelscore.functions.dates import released_between
from reelscore.functions.text import has_text, search_query
from reelscore.operators.joins import lookup_join, prefilter_by_keys
from reelscore.operators.ordered import add_row_number
from reelscore.operators.ranking import first_per_group
from reelscore.plans.stores import read_current_tables, last_seq, get_or_create_hit_log
from reelscore.scratch import checkpoint, stage
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import AppendLog, Warehouse

# Default release date range to search.
DEFAULT_START_DATE = "2025-01-01"
DEFAULT_END_DATE = "2025-01-02"


def filter_by_release_date(movies: DataFrame, start: str, end: str) -> DataFrame:
    """Return the movies that have a title and were released between ``start`` and ``end``, inclusive."""
    condition = released_between(start, end) & has_text("title")
    return movies.filter(condition).select("movie_id", "title", "release_date")


def get_search_terms(movies: DataFrame) -> DataFrame:
    """Return the ``search_term`` of every movie that has a title."""
    return movies.filter(has_text("title")).selectExpr(
        "movie_id", "title AS search_term"
    )


def result_sort_columns() -> list[Column]:
    """Return the sort order for a query's results: ascending rank, then album ID, with nulls last."""
    # An album can appear twice with different details, so break ties on those to keep the order deterministic.
    sort_columns = map(
        asc_nulls_last, ["rank", "album.id", "album.total_tracks", "album.name"]
    )
    details_hash = expr(
        "xxhash64(album.release_date, album.artists, map_entries(album.external_urls))"
    )
    return [*sort_columns, details_hash]


def get_top_hits(search_results: DataFrame) -> DataFrame:
    """Return the top-ranked result for each query."""
    return first_per_group(search_results, ["query"], result_sort_columns())


def search_titles(titles: DataFrame, search_results: DataFrame) -> DataFrame:
    """Join each ``search_term`` to the ``rank`` and ``album`` of its top hit and add a ``status``.

    The status is ``no_hit`` if there are no results, ``error`` if the top hit has no album ID, and otherwise ``stored``.
    """
    queries = titles.select("*", search_query("search_term"))
    top_hits = get_top_hits(prefilter_by_keys(search_results, queries, "query"))
    joined = lookup_join(
        queries,
        top_hits,
        "query",
        "left",
        salt_by="movie_id" if "movie_id" in titles.columns else None,
    )
    status = expr(
        "CASE WHEN rank IS NULL THEN 'no_hit' WHEN album.id IS NULL THEN 'error' ELSE 'stored' END"
    )
    return joined.select(*titles.columns, "rank", "album", status.alias("status"))


def build_log_entries(searches: DataFrame) -> DataFrame:
    """Convert successful searches to hit log rows. The input must have a ``seq`` column."""
    successful = searches.filter("status = 'stored'")
    return successful.selectExpr(
        "seq", "search_term", "album AS raw_data", "current_timestamp() AS searched_at"
    )


def failed_searches(searches: DataFrame) -> DataFrame:
    """Return the searches without a valid hit, each with its failure ``reason``."""
    reason = expr(
        "IF(status = 'no_hit', 'the search has no results', 'the top hit has no album id')"
    )
    return (
        searches.filter("status != 'stored'")
        .drop("seq", "rank", "album")
        .withColumn("reason", reason)
    )


def append_hits(
    searches: DataFrame, order_by: str, hit_log: AppendLog, tag: str = "batch"
) -> tuple[DataFrame, DataFrame]:
    """Number successful searches by ``order_by`` and log them. Return them and the new rows read back from the log."""
    numbered = add_row_number(
        searches.filter("status = 'stored'"),
        [order_by],
        "seq",
        start=last_seq(hit_log) + 1,
    )
    return numbered, hit_log.append(build_log_entries(numbered), tag=tag)


def search_and_log(
    titles: DataFrame,
    order_by: str,
    search_results: DataFrame,
    hit_log: AppendLog,
    reject_log: AppendLog,
) -> DataFrame:
    """Search the titles, append hits to ``hit_log`` in ``order_by`` order, and append failures to ``reject_log``.

    Returns the titles with their ``status``, and the ``album_id`` and ``seq`` read back from the hit log.
    """
    searches = checkpoint(search_titles(titles, search_results))
    (numbered, logged), _ = run_concurrently(
        hit_log.spark,
        lambda: append_hits(searches, order_by, hit_log),
        lambda: reject_log.append(failed_searches(searches)),
    )
    successful = numbered.join(
        logged.selectExpr("seq", "raw_data.id AS album_id"), "seq"
    )
    outcomes = successful.unionByName(
        searches.filter("status != 'stored'"), allowMissingColumns=True
    )
    return outcomes.select(*titles.columns, "status", "album_id", "seq")


def search_pending_titles(
    warehouse: Warehouse,
    data_dir: DataDir,
    batches: int,
    max_batches: int | None = None,
    retry_rejected: bool = False,
) -> int:
    """Search the titles that are not yet logged or rejected and return the number of batches committed.

    Titles are split into ``batches`` ranges by their lowest movie ID, and at most ``max_batches`` are processed, in
    order. The hit log and reject log are the only state, so a later call resumes with exactly the remaining titles.
    If ``retry_rejected`` is set, titles that previously had no valid hit are searched again.
    """
    if batches < 1:
        raise ValueError(f"batches must be positive, got {batches}")
    movies, search_results = read_current_tables(
        warehouse, data_dir, "movies", "search_results"
    )
    hit_log = get_or_create_hit_log(warehouse, data_dir)
    reject_log = warehouse.log("backfill_rejects")

    processed_terms = hit_log.read().select("search_term")
    if reject_log.exists():
        rejected_terms = reject_log.read().select("search_term")
        if retry_rejected:
            rejected_terms = failed_searches(
                search_titles(rejected_terms, search_results)
            ).select("search_term")
        processed_terms = processed_terms.union(rejected_terms)
    all_terms = get_search_terms(movies).unionByName(
        processed_terms, allowMissingColumns=True
    )
    term_status = all_terms.groupBy("search_term").agg(
        F.min("movie_id").alias("first_movie"),
        bool_or(isnull("movie_id")).alias("done"),
    )
    min_id, max_id = (
        bound or 0 for bound in movies.agg(F.min("movie_id"), F.max("movie_id")).first()
    )
    batch_expr = floor(
        (col("first_movie").cast("double") - min_id) * (batches / (max_id - min_id + 1))
    )
    pending_terms = stage(
        term_status.filter("NOT done").withColumn("batch", batch_expr), "batch"
    )

    batch_ids = sorted(pending_terms.agg(collect_set("batch")).first()[0])[:max_batches]
    for batch_id in batch_ids:
        titles = pending_terms.filter(col("batch") == batch_id).select(
            "search_term", "first_movie"
        )
        search_and_log(titles, "first_movie", search_results, hit_log, reject_log)
    return len(batch_ids)


def titles_by_date(
    spark: SparkSession,
    data_dir: DataDir,
    start: str = DEFAULT_START_DATE,
    end: str = DEFAULT_END_DATE,
) -> DataFrame:
    """List the titles that would be searched for a release date range."""
    return filter_by_release_date(read_table(spark, data_dir, "movies"), start, end)


def collect_albums(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    start: str = DEFAULT_START_DATE,
    end: str = DEFAULT_END_DATE,
) -> DataFrame:
    """Search for an album for every movie in a release date range and append the top hits to the hit log.

    Not idempotent: the log records every search, so a rerun appends the same hits with new sequence numbers.
    """
    warehouse = Warehouse(spark, out_dir)
    movies, search_results = read_current_tables(
        warehouse, data_dir, "movies", "search_results"
    )
    titles = get_search_terms(filter_by_release_date(movies, start, end))
    hit_log = get_or_create_hit_log(warehouse, data_dir)
    return search_and_log(
        titles, "movie_id", search_results, hit_log, warehouse.log("search_rejects")
    )


def backfill_album_search(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    batches: int = 2,
    pause_after: int = 1,
    retry_rejected: bool = False,
) -> DataFrame:
    """Search every title missing from the hit log and return the newly appended hits.

    The backfill stops after committing ``pause_after`` batches, then resumes using only the persisted
    tables, as it would after a crash.
    """
    warehouse = Warehouse(spark, out_dir)
    hit_log = get_or_create_hit_log(warehouse, data_dir)
    previous_seq = last_seq(hit_log)
    search_pending_titles(warehouse, data_dir, batches, max_batches=pause_after)
    search_pending_titles(warehouse, data_dir, batches, retry_rejected=retry_rejected)
    return (
        hit_log.read()
        .filter(col("seq") > previous_seq)
        .selectExpr("search_term", "raw_data.id AS album_id", "seq")
    )
