"""Find the repeated subgraph of a corpus's de Bruijn graph and compact it into non-branching paths.

Each word k-gram is an edge from its first k - 1 words to its last k - 1 words, and a document is a walk along these
edges. An edge is *repeated* if at least two walks traverse it. A node is non-branching if the walks that enter by one
edge are exactly those that leave by one other edge. A maximal chain of such nodes is a path that each of its walks
traverses in full, so a path of any size can be represented by its start offsets and its length.

Edges are identified by 64-bit hashes. Collisions can cause false positives but never false negatives, so the caller
verifies the paths against the texts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelscore.llm.anchors import in_regions
from reelscore.llm.edge_shuffle import (
    PACKET_SCHEMA,
    Edges,
    Route,
    ShuffleSettings,
    apply_to_edge_buckets,
    position_hashes,
    find_duplicate_groups,
    total_text_bytes,
)
from reelscore.llm.hashing import find_runs, mix64


def find_repeated_paths(
    texts_df: DataFrame, k: int, settings: ShuffleSettings = ShuffleSettings()
) -> DataFrame:
    """Find repeated paths in a DataFrame with a non-null bigint ``doc`` and a UTF-8 ``text``.

    Each output row (``doc``, ``start``, ``words``) is one occurrence of a path. Every k-gram that also occurs earlier
    is covered by a row whose words match an earlier row. Input rows with the same ``doc`` must have the same text.
    If the input has a ``regions`` column, as added by ``find_repeat_candidates``, only edges in those regions are used.
    """
    total_bytes = total_text_bytes(texts_df)
    doc_route = Route.plan(texts_df, total_bytes, settings, by_doc=True)
    edge_filter = partial(in_regions, k=k) if "regions" in texts_df.columns else None

    def partition_by_doc(bucket: Edges) -> pa.Table:
        return doc_route.send(_label_repeated_edges(bucket).by_place())

    packets_df = apply_to_edge_buckets(
        texts_df, k, partition_by_doc, PACKET_SCHEMA, settings, edge_filter, total_bytes
    )
    return doc_route.deliver(
        packets_df, partial(_compact_paths, k=k), "doc bigint, start int, words int"
    )


def _label_repeated_edges(bucket: Edges) -> Edges:
    """Return every occurrence of a repeated edge, with the edge hash replaced by a path label.

    The label hashes the documents and relative offsets of all occurrences of the edge, combined with those of this
    occurrence. It therefore stays constant along a walk until the path branches.
    """
    duplicate_idx, counts = find_duplicate_groups(bucket.hashes)
    _, docs, starts = bucket.take(duplicate_idx)
    group_starts = np.cumsum(counts) - counts
    walk_hashes = position_hashes(
        docs, starts - np.minimum.reduceat(starts, group_starts).repeat(counts)
    )
    return Edges(
        mix64(np.add.reduceat(walk_hashes, group_starts)).repeat(counts) ^ walk_hashes,
        docs,
        starts,
    )


def _compact_paths(steps: Edges, k: int) -> pa.Table:
    """Merge consecutive steps with the same label into paths. All steps of a document are in the same bucket."""
    keys = (steps.hashes >> 1) + steps.starts.astype(np.uint64)
    order = np.argsort(keys)
    # Deduplicate steps, since a duplicate input row emits each of its steps twice.
    order = order[find_runs(keys[order])[0]]
    run_starts, lengths = find_runs(
        keys[order] - np.arange(len(order), dtype=np.uint64)
    )
    _, docs, starts = steps.take(order[run_starts])
    return pa.table(
        {"doc": docs, "start": starts, "words": (lengths + k - 1).astype(np.int32)}
    )
