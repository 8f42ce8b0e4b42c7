"""Prefilter a corpus to the regions that may contain repeated word n-grams, with no false negatives.

The *anchor* (minimizer) of an n-gram is its half-length sub-n-gram with the lowest hash. Identical n-grams have
identical anchors, and adjacent n-grams usually share one. Shuffling only a fraction of the positions is therefore
enough to rule out every n-gram whose anchor is unique.

A document's ``regions`` value is a 64-bit mask. Each bit covers the n-grams that start in one block of words. In long
documents, the bit index wraps around.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from reelscore.llm.edge_shuffle import (
    Edges,
    ShuffleSettings,
    apply_to_edge_buckets,
    find_duplicate_groups,
    total_text_bytes,
)
from reelscore.operators.joins import lookup_join


def find_repeat_candidates(
    texts_df: DataFrame, k: int, settings: ShuffleSettings = ShuffleSettings()
) -> DataFrame:
    """Return the (``doc``, ``text``) rows that may contain a repeated k-gram, with a candidate ``regions`` mask."""
    reach = k // 2 + 1
    candidates_df = apply_to_edge_buckets(
        texts_df,
        k - reach + 1,
        partial(_find_repeat_regions, k=k, reach=reach),
        "doc bigint, regions bigint",
        settings,
        choose=lambda _rows, edges, _owners: _is_minimizer(edges.hashes, reach),
        size=total_text_bytes(texts_df) * 2 / (reach + 1),
    )
    regions_df = candidates_df.groupBy("doc").agg(bit_or("regions").alias("regions"))
    return lookup_join(texts_df, regions_df, "doc")


def in_regions(
    rows: pa.RecordBatch, edges: Edges, owners: np.ndarray, k: int
) -> np.ndarray:
    """Return a boolean mask of the k-grams that start within their row's ``regions``."""
    return (
        rows["regions"].to_numpy().take(owners) & _region_bitmask(edges.starts, k) != 0
    )


def _region_bitmask(starts: np.ndarray, k: int) -> np.ndarray:
    return np.int64(1) << (starts // k & 63)


def _is_minimizer(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return a boolean mask of the hashes that are the minimum of some window of size ``reach``, including ties."""
    if len(hashes) < reach:
        return np.zeros(len(hashes), bool)
    window_mins = _sliding_window_reduce(np.minimum, hashes, reach)
    return hashes == _sliding_window_reduce(
        np.maximum, np.pad(window_mins, reach - 1), reach
    )


def _sliding_window_reduce(
    reduce_fn: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = reduce_fn(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_repeat_regions(bucket: Edges, k: int, reach: int) -> pa.Table:
    """For each repeated anchor, return a bitmask of the one or two blocks where the k-grams containing it start."""
    _, docs, starts = bucket.take(find_duplicate_groups(bucket.hashes)[0])
    return pa.table(
        {
            "doc": docs,
            "regions": _region_bitmask(np.maximum(starts - reach + 1, 0), k)
            | _region_bitmask(starts, k),
        }
    )
