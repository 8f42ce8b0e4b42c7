import json
import time
from unittest import mock

from reelscore.plans.ingest import service
from reelscore.plans.ingest.service import (
    ServiceConfig,
    fetch_with_retries,
    fetch_search_results,
    remote_album_lookup,
)
from reelscore.scratch import stage
from reelscore.sources import tables
from tests.support import assert_same_rows, at, make_df, query_duckdb, to_sorted_rows


def test_lookup_fetches_each_album_once_and_routes_failures_to_rejects(
    spark, make_data, out_dir, warehouse
):
    # Synthetic service responses, some intentionally malformed.
    responses = {
        "found": (200, '{"name": "Alpha", "popularity": 7}'),
        "gone": (404, "{}"),
        "throttled": (429, "{}"),
        "cut": (200, '{"name": '),
        "not text": (200, {"name": "Beta"}),
    }
    call_count = spark.sparkContext.accumulator(0)
    client_count = spark.sparkContext.accumulator(0)

    def connect():
        client_count.add(1)
        return lambda album_id: call_count.add(1) or responses[album_id]

    ids = [*responses, "raises", None] * 2
    data = make_data(
        movie_albums=[(seq, "title", {"id": id_}, at()) for seq, id_ in enumerate(ids)]
    )
    for _ in range(2):
        result = remote_album_lookup(
            spark, data, out_dir, max_concurrent_calls=2, connect=connect
        )
        assert to_sorted_rows(
            result.selectExpr(
                "album_id", "outcome", "name", "popularity", "length(error) > 0"
            )
        ) == [
            ("cut", "error", None, None, True),
            ("found", "found", "Alpha", 7, None),
            ("gone", "missing", None, None, None),
            ("not text", "error", None, None, True),
            ("raises", "error", None, None, True),
            ("throttled", "error", None, None, True),
        ]
    assert call_count.value == 6 and client_count.value <= 2
    assert warehouse.snapshot("fetched_albums").read().count() == 1
    assert warehouse.snapshot("fetch_rejects").read().count() == 5


def test_dry_run_replays_first_recorded_responses(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = remote_album_lookup(spark, data_dir)
    assert_same_rows(
        result.drop("error"), query_duckdb(data_dir, "FROM recorded_album_answers")
    )
    assert result.filter("(outcome = 'error') != (error IS NOT NULL)").isEmpty()


def test_search_responses_are_parsed_into_ranked_results(spark, warehouse):
    def client(query):
        items = [
            {"id": f"{query}{n}", "external_urls": {"web": "x"}}
            for n in range(len(query))
        ]
        return 500 if query == "down" else 200, json.dumps({"albums": {"items": items}})

    queries = make_df(spark, "query string", zip(["ab", "", "down"]))
    results = fetch_search_results(queries, ServiceConfig(lambda: client), warehouse)
    actual = results.select("query", "rank", "album.id", "album.external_urls.web")
    assert to_sorted_rows(actual) == [("ab", 1, "ab0", "x"), ("ab", 2, "ab1", "x")]
    assert to_sorted_rows(
        warehouse.snapshot("query_rejects").read().select("query", "error")
    ) == [("down", "HTTP status 500")]


def test_retries_resume_from_last_attempt_per_key(spark, warehouse):
    # Synthetic HTTP statuses per key, in call order. The null key has no recording, so all its calls fail.
    statuses = {
        "": [200],
        "late": [500, 429, 200],
        "gone": [500, 404],
        "dropped": [500, 200],
        "new": [500, 200],
    }
    recorded_rows = [
        (key, n, status, "{}")
        for key, codes in statuses.items()
        for n, status in enumerate(codes, start=1)
    ]
    recording = make_df(
        spark, "key string, call_no int, http_status int, body string", recorded_rows
    )
    response_log = warehouse.log("answers")

    def fetch(keys, max_calls):
        config = ServiceConfig(
            service.make_replay_connector(), max_calls=max_calls, recording=recording
        )
        responses = fetch_with_retries(
            make_df(spark, "key string", zip(keys * 2)), "key", config, response_log
        )
        return responses.select("key", "call_no", "outcome")

    assert fetch([], 2).isEmpty()
    fetch(["", "gone", "dropped", None], 1)
    fetch(["late"], 2)
    expected = [
        ("", 1, "found"),
        ("late", 3, "found"),
        ("gone", 2, "missing"),
        ("dropped", 1, "error"),
        ("new", 2, "found"),
        (None, 3, "error"),
    ]
    for max_calls in (3, 1):
        assert_same_rows(fetch(["", "late", "gone", "new", None], max_calls), expected)
    expected_calls = [
        (key, n + 1) for key, call_count, _ in expected for n in range(call_count)
    ]
    assert_same_rows(response_log.read().select("key", "call_no"), expected_calls)


def test_each_batch_stages_one_request_file_without_relisting_log(
    spark, warehouse, monkeypatch
):
    staged = []
    monkeypatch.setattr(
        service, "stage", lambda *args: staged.append(stage(*args)) or staged[-1]
    )
    requests = spark.range(160, numPartitions=4).selectExpr("string(id) AS key")
    response_log = warehouse.log("answers")
    with mock.patch.object(
        tables, "_glob_listing", wraps=tables._glob_listing
    ) as listing_spy:
        responses = fetch_with_retries(
            requests,
            "key",
            ServiceConfig(lambda: lambda key: (200, "{}"), calls_per_batch=10),
            response_log,
        )
    assert_same_rows(responses.select("key"), requests)
    assert (
        len(response_log.commits()) == len(staged[0].inputFiles()) == 16
        and listing_spy.call_count < 8
    )


def test_parallel_batches_respect_concurrency_limit_and_resume_after_crash(
    spark, warehouse, tmp_path, crash_before
):
    call_log = tmp_path / "calls.txt"

    def client(key):
        start = time.time()
        time.sleep(0.05)
        with call_log.open("a") as log_file:
            log_file.write(f"{key} {start} {time.time()}\n")
        return 200, "{}"

    requests = spark.range(60).selectExpr("string(id) AS key")
    config = ServiceConfig(lambda: client, max_concurrent_calls=3, calls_per_batch=10)
    with crash_before("answers", 4):
        fetch_with_retries(requests, "key", config, warehouse.log("answers"))
    assert_same_rows(
        fetch_with_retries(requests, "key", config, warehouse.log("answers")).select(
            "key"
        ),
        requests,
    )

    calls = [
        tuple(map(float, line.split())) for line in call_log.read_text().splitlines()
    ]
    assert sorted(key for key, _, _ in calls) == list(range(60))
    assert (
        max(
            sum(start <= timestamp < end for _, start, end in calls)
            for _, timestamp, _ in calls
        )
        <= 3
    )
