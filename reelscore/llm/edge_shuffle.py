"""Shuffle that co-locates occurrences of the same word k-gram across a corpus.

There is one occurrence (an *edge*) per word, which is too many to shuffle as individual rows. Edges are instead packed
into binary packets, at about twelve bytes per edge, and bucketed by hash prefix. Each task's fan-out is limited to keep
packets large. A corpus that needs more buckets is shuffled in several hops, each resolving more bits of the prefix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reelscore.llm.hashing import (
    CHUNK_SIZE,
    batch_word_hashes,
    find_runs,
    mix64,
    window_hashes,
)
from reelscore.operators.partitioning import shuffle_partitions

PACKET_SCHEMA = (
    "bucket int, first_doc bigint, hashes binary, doc_steps binary, starts binary"
)


@dataclass(frozen=True)
class ShuffleSettings:
    """Limits on per-task memory usage. They do not affect results.

    Edges are packed ``chunk_edges`` at a time, each bucket covers up to ``bucket_bytes`` of text, and each hop resolves
    up to ``hop_bits`` bits of the bucket id. With the defaults, one hop handles 8 GB of text and two handle 17 TB.
    """

    chunk_edges: int = 500_000
    bucket_bytes: int = 4 << 20
    hop_bits: int = 11


class Edges(NamedTuple):
    """Word k-gram occurrences, stored as parallel arrays of hash, document id and starting word offset."""

    hashes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Edges":
        """Return the edges at the given indices."""
        return Edges(*(column[indices] for column in self))

    def by_place(self) -> "Edges":
        """Return the edges sorted by position: document id, then word offset."""
        if not len(self.docs):
            return self
        doc_keys = (self.docs - self.docs.min()).view(np.uint64)
        if doc_keys.max() >> 32:
            doc_keys = np.unique(self.docs, return_inverse=True)[1].astype(np.uint64)
        return self.take(np.argsort(doc_keys << 32 | self.starts.astype(np.uint64)))


# Takes a record batch, its edges and each edge's row index, and returns a mask of the edges to shuffle.
EdgeSelector = Callable[[pa.RecordBatch, Edges, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan that buckets edges by hash or by document.

    ``settled`` holds the cumulative number of bucket id bits resolved after each hop.
    """

    settled: tuple[int, ...]
    partitions: int
    by_doc: bool

    @staticmethod
    def plan(
        texts: DataFrame, size: float, routing: ShuffleSettings, by_doc: bool = False
    ) -> "Route":
        """Plan a route sized for the edges of ``size`` bytes of text."""
        num_partitions = shuffle_partitions(texts)
        bucket_bits = (
            max(ceil(size / routing.bucket_bytes), num_partitions, 2) - 1
        ).bit_length()
        num_hops = ceil(bucket_bits / routing.hop_bits)
        return Route(
            tuple(bucket_bits * hop // num_hops for hop in range(num_hops + 1)),
            num_partitions,
            by_doc,
        )

    def send(self, edges: Edges, hop: int = 0) -> pa.Table:
        """Pack position-sorted edges into one packet per bucket, using a per-sender salt for the unresolved bits."""
        bits_before, bits_after = self.settled[hop : hop + 2]
        salt = int(position_hashes(edges.docs[:1], edges.starts[:1]).sum()) % (
            1 << self.settled[-1] - bits_after
        )
        if not self.by_doc:
            edges = _salt_duplicate_edges(edges, bits_before)
        keys = mix64(edges.docs) if self.by_doc else edges.hashes
        return _pack_edges(
            edges, salt << bits_after | (keys >> 64 - bits_after).view(np.int64)
        )

    def deliver(
        self, packets: DataFrame, func: Callable[[Edges], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the packets from ``send`` through the remaining hops and apply ``func`` to each bucket."""
        for hop in range(1, len(self.settled) - 1):
            packets = self._per_bucket(
                packets, partial(self._relay, hop=hop), PACKET_SCHEMA
            )
        return self._per_bucket(packets, func, schema)

    def _relay(self, edges: Edges, hop: int) -> pa.Table:
        return self.send(edges.by_place(), hop)

    def _per_bucket(
        self, packets: DataFrame, func: Callable[[Edges], pa.Table], schema: str
    ) -> DataFrame:
        partitioned_df = packets.repartitionById(self.partitions, "bucket")
        return partitioned_df.groupBy("bucket").applyInArrow(
            lambda bucket: func(_unpack_edges(bucket)), schema
        )


def apply_to_edge_buckets(
    texts: DataFrame,
    k: int,
    func: Callable[[Edges], pa.Table],
    schema: str,
    routing: ShuffleSettings,
    choose: EdgeSelector | None = None,
    size: float | None = None,
) -> DataFrame:
    """Bucket the word k-grams of ``texts`` by hash and apply ``func`` to each bucket.

    ``texts`` must have a non-null ``doc`` column and a UTF-8 ``text`` column. Every repeat of a k-gram shares a bucket
    and a hash with at least one earlier occurrence. ``choose`` optionally filters the k-grams. ``size`` is the number
    of text bytes that the selected k-grams represent, and defaults to the total text size.
    """
    route = Route.plan(
        texts, total_text_bytes(texts) if size is None else size, routing
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            _edges(rows, k, choose) for batch in batches for rows in _split_batch(batch)
        )
        for chunk in _chunk_edges(edge_batches, routing.chunk_edges):
            yield from route.send(chunk).to_batches()

    # Sorting puts the earliest occurrence first in each chunk and keeps chunking deterministic across task retries.
    return route.deliver(
        texts.sortWithinPartitions("doc", "text").mapInArrow(
            pack_partition, PACKET_SCHEMA
        ),
        func,
        schema,
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(length("text"))).first()[0] or 0


def position_hashes(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each (document id, word offset) pair."""
    return mix64(mix64(docs) + starts.astype(np.uint64))


def find_duplicate_groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated hashes, grouped by value, and the size of each group."""
    order = np.argsort(hashes)
    _, counts = find_runs(hashes.take(order))
    return order[np.repeat(counts > 1, counts)], counts[counts > 1]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``CHUNK_SIZE`` bytes of text so that their arrays fit in the CPU cache."""
    for start, count in zip(
        *find_runs(np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK_SIZE)
    ):
        yield batch.slice(start, count)


def _edges(rows: pa.RecordBatch, k: int, choose: EdgeSelector | None) -> Edges:
    words, word_counts = batch_word_hashes(rows["text"].to_pylist())
    edge_counts = np.maximum(word_counts - (k - 1), 0)
    row_indices = np.arange(len(edge_counts)).repeat(edge_counts)
    starts = np.arange(len(row_indices)) - (
        np.cumsum(edge_counts) - edge_counts
    ).repeat(edge_counts)
    hashes = window_hashes(words, k).take(
        starts + (np.cumsum(word_counts) - word_counts).repeat(edge_counts)
    )
    edges = Edges(
        hashes, rows["doc"].to_numpy().repeat(edge_counts), starts.astype(np.int32)
    )
    if choose:
        edges = edges.take(np.flatnonzero(choose(rows, edges, row_indices)))
    # Rehash to avoid bucket skew, since the selector may favour certain hash values.
    return edges._replace(hashes=mix64(edges.hashes))


def _chunk_edges(found: Iterator[Edges], size: int) -> Iterator[Edges]:
    """Rebatch a stream of edges into chunks of at most ``size``, preserving order."""
    buffer, num_buffered = [], 0
    for edges in found:
        while num_buffered + len(edges.hashes) >= size:
            buffer.append(edges.take(slice(size - num_buffered)))
            yield Edges(*map(np.concatenate, zip(*buffer)))
            edges = edges.take(slice(size - num_buffered, None))
            buffer = []
            num_buffered = 0
        buffer.append(edges)
        num_buffered += len(edges.hashes)
    if num_buffered:
        yield Edges(*map(np.concatenate, zip(*buffer)))


def _salt_duplicate_edges(edges: Edges, resolved_bits: int) -> Edges:
    """Salt duplicate hashes to avoid skew from hot keys. The edges must be sorted by position.

    Every edge in a duplicate group, including the first, gets a hash salted with the position of the first. The first
    is also emitted unsalted so that it can match edges from other tasks. As a result, even a very common passage sends
    only one unsalted edge from each chunk or bucket to the task that handles its hash.
    """
    duplicate_indices, group_sizes = find_duplicate_groups(edges.hashes)
    first_indices = np.minimum.reduceat(
        duplicate_indices, np.cumsum(group_sizes) - group_sizes
    )
    salts = (
        position_hashes(edges.docs[first_indices], edges.starts[first_indices])
        >> resolved_bits
        | 1
    )

    copy_counts = np.ones(len(edges.hashes), np.int64)
    copy_counts[first_indices] = 2
    salted = edges.take(np.arange(len(copy_counts)).repeat(copy_counts))
    salted.hashes[np.cumsum(copy_counts)[duplicate_indices] - 1] ^= salts.repeat(
        group_sizes
    )
    return salted


def _pack_edges(edges: Edges, buckets: np.ndarray) -> pa.Table:
    """Serialize edges into one packet per bucket.

    Delta-encoding the document ids and downcasting to the narrowest integer type keeps a position to about four bytes.
    """
    sort_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    hashes, docs, starts = edges.take(sort_keys & 0xFFFFFFFF)
    packet_starts, _ = find_runs(sort_keys >> 32)
    doc_deltas = np.diff(docs, prepend=0).view(np.uint64)
    doc_deltas[packet_starts] = 0

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (np.append(packet_starts, len(values)) * values.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(packet_starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    def downcast(values: np.ndarray) -> np.ndarray:
        return values.astype(np.min_scalar_type(values.max(initial=0)))

    return pa.table(
        {
            "bucket": pa.array(sort_keys[packet_starts] >> 32, pa.int32()),
            "first_doc": docs[packet_starts],
            "hashes": to_binary_array(hashes),
            "doc_steps": to_binary_array(downcast(doc_deltas)),
            "starts": to_binary_array(downcast(starts)),
        }
    )


def _unpack_edges(packets: pa.Table) -> Edges:
    counts = pc.binary_length(packets["hashes"]).to_numpy() // 8

    def decode_column(name: str, dtype: type) -> np.ndarray:
        values = np.empty(counts.sum(), dtype)
        widths = pc.binary_length(packets[name]).to_numpy() // counts
        for width in np.unique(widths):
            has_width = widths == width
            packed = pa.concat_arrays(
                packets[name].filter(pa.array(has_width)).chunks
            ).buffers()[2]
            values[has_width.repeat(counts)] = np.frombuffer(
                packed, f"u{width}", counts[has_width].sum()
            )
        return values

    docs = np.cumsum(decode_column("doc_steps", np.uint64).view(np.int64))
    docs += (packets["first_doc"].to_numpy() - docs[np.cumsum(counts) - counts]).repeat(
        counts
    )
    return Edges(
        decode_column("hashes", np.uint64), docs, decode_column("starts", np.int32)
    )
