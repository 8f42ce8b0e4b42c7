"""Call the album and search services through caller-supplied clients."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, pmod, posexplode, xxhash64

from reelscore.functions.documents import get_array, get_typed_value
from reelscore.operators.partitioning import repartition_by_keys
from reelscore.operators.ranking import first_per_group, top_k_per_group
from reelscore.operators.remote import Client, call_service
from reelscore.plans.ingest.search import result_sort_columns
from reelscore.plans.relations import with_album_id
from reelscore.plans.responses.parsing import catalog_fields, with_document
from reelscore.plans.stores import read_current_hits
from reelscore.scratch import checkpoint, stage
from reelscore.sources import schemas
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.tables import AppendLog, Commit, Warehouse

MAX_CONCURRENT_CALLS = 8
CALLS_PER_BATCH = 20_000
# Maximum number of albums in one search service response.
SEARCH_PAGE_SIZE = 20

_OUTCOME_EXPR = "CASE WHEN document IS NOT NULL THEN 'found' WHEN http_status = 404 THEN 'missing' ELSE 'error' END"
_IS_RESOLVED = "outcome != 'error'"
_ERROR_MESSAGE_EXPR = "coalesce(error, IF(http_status = 200, 'the body is not a JSON object', 'HTTP status ' || http_status))"


@dataclass(frozen=True)
class ServiceConfig:
    """Connection, concurrency and retry settings for a service.

    A key is retried until it is found or missing, up to ``max_calls`` attempts across all runs. ``recording`` is for
    dry runs: it holds the ``http_status`` and ``body`` per key and ``call_no``, passed to the client with the key.
    """

    connect: Callable[[], Client]
    max_concurrent_calls: int = MAX_CONCURRENT_CALLS
    max_calls: int = 1
    calls_per_batch: int = CALLS_PER_BATCH
    recording: DataFrame | None = None

    def __post_init__(self):
        if min(self.max_concurrent_calls, self.max_calls, self.calls_per_batch) < 1:
            raise ValueError(
                "the numbers of concurrent calls, calls per key and calls per batch must be positive"
            )


def get_logged_album_ids(hits: DataFrame) -> DataFrame:
    """Return the distinct non-null album IDs in the hit log."""
    return (
        with_album_id(hits).filter("album_id IS NOT NULL").select("album_id").distinct()
    )


def fetch_with_retries(
    requests: DataFrame, key: str, config: ServiceConfig, response_log: AppendLog
) -> DataFrame:
    """Fetch the distinct keys in ``requests`` and return the latest response and ``outcome`` of every key so far.

    Raw responses are appended to ``response_log`` in batches, and all other state is derived from it. An interruption
    loses at most one batch of calls per concurrent client, and no later step or run repeats a persisted call.
    """
    unresolved = checkpoint(_get_pending_keys(requests, key, response_log))
    new_commits = []
    for call_no in range(1, config.max_calls + 1):
        pending = unresolved.filter(f"calls = {call_no - 1}").select(key)
        if new_commits:
            pending = checkpoint(
                pending.union(
                    response_log.read(*new_commits)
                    .filter(f"NOT ({_IS_RESOLVED})")
                    .select(key)
                )
            )
        new_commits = _call_and_save(pending, key, call_no, config, response_log)
    # A 'found' response is final for its key, so those bodies need no shuffle. Only a retry can supersede a failure.
    responses = response_log.read()
    found = responses.filter("outcome = 'found'")
    failed = _anti_join_null_safe(
        responses.filter("outcome != 'found'"), found.filter("call_no > 1"), key
    )
    # Repeating the filter after the window lets Spark prune this branch when only 'found' responses are read.
    return found.unionByName(
        first_per_group(failed, [key], [desc("call_no")]).filter("outcome != 'found'")
    )


def fetch_albums(
    requests: DataFrame, config: ServiceConfig, warehouse: Warehouse
) -> DataFrame:
    """Fetch each distinct requested ``album_id`` and return its ``outcome``, ``call_no``, ``error`` and album fields.

    All albums found so far are written to ``fetched_albums`` with the catalog's columns, the rest to ``fetch_rejects``.
    """
    responses = fetch_with_retries(
        requests, "album_id", config, warehouse.log("album_answers")
    )
    found = with_document(responses.filter("outcome = 'found'")).select(
        "album_id", "call_no", *catalog_fields()
    )
    found, rejects = warehouse.publish(
        fetched_albums=found, fetch_rejects=responses.filter("outcome != 'found'")
    )
    failures = rejects.select("album_id", "call_no", "outcome", "error")
    outcomes = found.withColumn("outcome", lit("found")).unionByName(
        failures, allowMissingColumns=True
    )
    return outcomes.join(requests, "album_id", "left_semi")


def fetch_search_results(
    requests: DataFrame, config: ServiceConfig, warehouse: Warehouse
) -> DataFrame:
    """Send each distinct ``query`` in ``requests`` and publish the ranked albums as ``search_results``.

    The service returns albums under ``albums.items`` in rank order. Failed queries are written to ``query_rejects``.
    """
    responses = fetch_with_retries(
        requests, "query", config, warehouse.log("search_answers")
    )
    exploded_items = posexplode(get_array("document", "$.albums.items")).alias(
        "index", "item"
    )
    items = with_document(responses.filter("outcome = 'found'")).select(
        "query", exploded_items
    )
    album = get_typed_value("item", "$", schemas.ALBUM_SUMMARY)
    ranked = items.select("query", expr("index + 1 AS rank"), album.alias("album"))
    return warehouse.publish(
        search_results=ranked, query_rejects=responses.filter("outcome != 'found'")
    )[0]


def make_replay_connector() -> Callable[[], Client]:
    """Return a ``connect`` factory for dry runs, whose client replays the response recorded with each request."""

    def replay(
        http_status: int | None, body: str | None, **_request: object
    ) -> tuple[int, str | None]:
        if http_status is None:
            raise TimeoutError("no answer was recorded")
        return http_status, body

    return lambda: replay


def build_lookup_recording(responses: DataFrame, max_calls: int) -> DataFrame:
    """Build a recording of each album's first ``max_calls`` calls in the service log, deduplicating redeliveries."""
    calls = responses.select(
        "album_id", "response_id", "http_status", "body"
    ).dropDuplicates(["response_id"])
    return top_k_per_group(
        calls, ["album_id"], ["response_id"], max_calls, "call_no"
    ).drop("response_id")


def build_search_recording(queries: DataFrame, search_results: DataFrame) -> DataFrame:
    """Build a recording of the first page of stored results for each ``query``, or an empty page if it has none."""
    top_results = top_k_per_group(
        search_results, ["query"], result_sort_columns(), SEARCH_PAGE_SIZE, "place"
    )
    sorted_items_expr = "array_sort(collect_list(struct(place, album)), (a, b) -> a.place - b.place).album AS items"
    pages = queries.join(
        top_results.groupBy("query").agg(expr(sorted_items_expr)), "query", "left"
    )
    body_expr = (
        "to_json(struct(struct(coalesce(items, array()) AS items) AS albums)) AS body"
    )
    return pages.selectExpr("query", "1 AS call_no", "200 AS http_status", body_expr)


def get_dry_run_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a separate warehouse for replayed responses, so that live runs never reuse them."""
    return Warehouse(warehouse.spark, warehouse.path("dry_run"))


def remote_album_lookup(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    max_concurrent_calls: int = MAX_CONCURRENT_CALLS,
    connect: Callable[[], Client] | None = None,
    max_calls: int = 1,
    calls_per_batch: int = CALLS_PER_BATCH,
) -> DataFrame:
    """Fetch every logged album across the cluster and classify each ID as found, missing or failed.

    ``connect`` creates a client that is called as ``client(album_id=...)``; enrichment then uses the fetched albums.
    If it is omitted, the service log is replayed without network access and tables are written to ``dry_run/``. To
    retry failed IDs, rerun with a higher ``max_calls``.
    """
    warehouse = Warehouse(spark, out_dir)
    recording = None
    requests = get_logged_album_ids(read_current_hits(warehouse, data_dir))
    if connect is None:
        recording = build_lookup_recording(
            read_table(spark, data_dir, "album_responses"), max_calls
        )
        connect = make_replay_connector()
        warehouse = get_dry_run_warehouse(warehouse)
    config = ServiceConfig(
        connect, max_concurrent_calls, max_calls, calls_per_batch, recording
    )
    return fetch_albums(requests, config, warehouse).select(
        "album_id", "outcome", "name", "popularity", "error"
    )


def _get_pending_keys(
    requests: DataFrame, key: str, response_log: AppendLog
) -> DataFrame:
    """Return the distinct requested keys that are still unresolved, each with its number of ``calls`` so far."""
    if not response_log.exists():
        return requests.select(key).distinct().withColumn("calls", lit(0))
    history = (
        response_log.read()
        .select(key, "call_no", "outcome")
        .unionByName(requests.select(key), allowMissingColumns=True)
    )
    key_status = history.groupBy(key).agg(
        expr("bool_or(call_no IS NULL) AS requested"),
        expr(f"count_if({_IS_RESOLVED}) > 0 AS settled"),
        expr("coalesce(max(call_no), 0) AS calls"),
    )
    return key_status.filter("requested AND NOT settled").select(key, "calls")


def _call_and_save(
    pending: DataFrame,
    key: str,
    call_no: int,
    config: ServiceConfig,
    response_log: AppendLog,
) -> list[Commit]:
    """Make one call per key and return the new commits. Batches run in parallel and share the concurrency limit."""
    # Always write a first batch, even if it is empty, so that the table exists for readers.
    num_batches = max(
        math.ceil(pending.count() / config.calls_per_batch),
        0 if response_log.exists() else 1,
    )
    if not num_batches:
        return []
    if config.recording is not None:
        recorded = config.recording.filter(f"call_no = {call_no}").drop("call_no")
        # Force a sort-merge join: bodies are far smaller on disk than in memory, so a size-based broadcast is unsafe.
        pending = pending.join(recorded.hint("merge"), key, "left")
    get_batch = _split_into_batches(pending, key, num_batches)
    parallelism = min(num_batches, config.max_concurrent_calls)

    def fetch_batch(batch_id: int) -> DataFrame:
        num_clients = config.max_concurrent_calls // parallelism + (
            batch_id < config.max_concurrent_calls % parallelism
        )
        responses = with_document(
            call_service(get_batch(batch_id), key, config.connect, num_clients)
        )
        classified = responses.withColumns(
            {"call_no": lit(call_no), "outcome": expr(_OUTCOME_EXPR)}
        ).drop("document")
        return classified.withColumn(
            "error", expr(f"IF(outcome = 'error', {_ERROR_MESSAGE_EXPR}, NULL)")
        )

    return response_log.append_many(fetch_batch, num_batches, parallelism)


def _anti_join_null_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.join(
        right.select(col(key).alias("_other")),
        col(key).eqNullSafe(col("_other")),
        "left_anti",
    )


def _split_into_batches(
    df: DataFrame, key: str, parts: int
) -> Callable[[int], DataFrame]:
    """Return a function that gets a batch by index. Repartition before staging, or each task writes a file per batch."""
    if parts == 1:
        # The shuffle boundary keeps upstream computation out of the task that runs the client.
        return lambda _part: df.repartition(1)
    staged = stage(
        repartition_by_keys(
            df.withColumn("part", pmod(xxhash64(key), lit(parts))), "part"
        ),
        "part",
    )
    return lambda part: staged.filter(col("part") == part).drop("part")
