"""Web service calls from the executors, using a caller-supplied client."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Takes a request's columns as keyword arguments and returns the HTTP status and the body.
Client = Callable[..., tuple[int, str | None]]


def call_service(
    requests: DataFrame,
    key: str,
    client_factory: Callable[[], Client],
    max_concurrent_calls: int,
) -> DataFrame:
    """Make one call per request and return its string ``key``, ``http_status``, ``body`` and ``error``.

    Each task creates one client with ``client_factory`` and makes its calls sequentially, so the number of
    tasks caps concurrency. An exception in a call only sets that row's ``error``. Every action on the result
    calls the service again, so write it once and read it back. Even then, a retried task repeats its calls.

    With a single client the requests are coalesced without a shuffle, so they should already be materialised
    or shuffled.
    """
    if max_concurrent_calls < 1:
        raise ValueError(
            f"max_concurrent_calls must be positive, got {max_concurrent_calls}"
        )
    schema = pa.schema(
        {
            key: pa.string(),
            "http_status": pa.int32(),
            "body": pa.string(),
            "error": pa.string(),
        }
    )

    def send_request(client: Client, request: dict) -> dict:
        try:
            status, body = client(**request)
            # Convert here so that a response of the wrong type becomes a row-level error instead of failing the task.
            return {
                "http_status": int(status),
                "body": None if body is None else body.encode(),
            }
        except Exception as error:
            return {"error": repr(error)}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            responses = [
                {key: request[key], **send_request(client, request)}
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(responses, schema)

    partitioned = (
        requests.coalesce(1)
        if max_concurrent_calls == 1
        else requests.repartition(max_concurrent_calls, key)
    )
    return partitioned.mapInArrow(
        process_partition, f"{key} string, http_status int, body string, error string"
    )
