"""Find pairs of 64-bit fingerprints within a Hamming radius using meet-in-the-middle ball hashing.

Two fingerprints are at most r bits apart if and only if some variant lies within floor(r / 2) bits of one and
ceil(r / 2) bits of the other. Each fingerprint therefore emits all variants within half the radius, and a shuffle
co-locates equal variants.

At radius 3 that is 2,081 variants per fingerprint. To reduce shuffle volume, the shuffle key is a variant's bit prefix,
called its *cell*, and one row represents all variants of a fingerprint in that cell (137 rows for a 16-bit prefix). The
task that receives a cell enumerates its variants. Oversized cells are split on a longer prefix, down to single variants
if necessary. The number of fingerprints that share one variant is bounded by the size of the Hamming ball.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode

from reelscore.llm.columns import constant
from reelscore.llm.hashing import HashPrefilter, find_runs
from reelscore.operators.joins import broadcast_if_small, lookup_join
from reelscore.operators.partitioning import repartition_by_keys
from reelscore.scratch import stage

BITS = 64
# Number of low-order bits that can vary within a cell, initially and after each split.
FREE_BIT_OPTIONS = (48, 40, 32, 24, 16, 8, 0)
MAX_CELL_VARIANTS = 2_000_000
# A task resets its union-find above this many fingerprints. The only effect is that redundant pairs may be emitted.
MAX_UNION_FIND_SIZE = 500_000


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return (``source``, ``target``) pairs from a ``fingerprint`` column of distinct, non-null bigint values.

    Every pair is within ``radius``, and any two values within ``radius`` end up in the same connected component, so
    dense clusters are not expanded into all their pairs. ``cell_variants`` limits per-task memory, not the result.
    """
    if radius < 0:
        raise ValueError("radius must not be negative")
    reach = (radius + 1) // 2
    remaining_flips = reach - bit_count(col("variant").bitwiseXOR(col("fingerprint")))
    variants_df = repartition_by_keys(
        fingerprints.select("fingerprint", col("fingerprint").alias("variant")),
        "fingerprint",
    )

    pair_dfs = []
    for prev_free_bits, free_bits in zip((BITS, *FREE_BIT_OPTIONS), FREE_BIT_OPTIONS):
        balls = [
            _hamming_ball(range(free_bits, prev_free_bits), flips).tolist()
            for flips in range(reach + 1)
        ]
        masks_df = variants_df.select(
            "*",
            explode(constant(balls, "array<array<bigint>>")[remaining_flips]).alias(
                "mask"
            ),
        )
        variants_df = masks_df.selectExpr(
            "fingerprint",
            "variant ^ mask AS variant",
            f"(variant ^ mask) >> {free_bits} AS cell",
        )

        variant_count = F.sum(
            constant(_hamming_ball_sizes(free_bits, reach), "array<bigint>")[
                remaining_flips
            ]
        )
        cell_sizes_df = variants_df.groupBy("cell").agg(variant_count.alias("load"))
        oversized_df = broadcast_if_small(
            cell_sizes_df.filter(col("load") > cell_variants).select("cell")
        )
        if not free_bits or oversized_df.isEmpty():
            pair_dfs.append(_match_within_cells(variants_df, free_bits, radius))
            break
        pair_dfs.append(
            _match_within_cells(
                lookup_join(variants_df, oversized_df, "cell", "left_anti"),
                free_bits,
                radius,
            )
        )
        variants_df = lookup_join(variants_df, oversized_df, "cell", "left_semi")
    return stage(reduce(DataFrame.union, pair_dfs).distinct())


def _hamming_sphere(bits: range, flips: int) -> np.ndarray:
    """Return all masks with exactly ``flips`` of the given bits set."""
    masks = [
        sum(1 << bit for bit in set_bits) for set_bits in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball(bits: range, flips: int) -> np.ndarray:
    return np.concatenate([_hamming_sphere(bits, count) for count in range(flips + 1)])


def _hamming_ball_sizes(bits: int, reach: int) -> list[int]:
    return [
        sum(comb(bits, count) for count in range(flips + 1))
        for flips in range(reach + 1)
    ]


def _match_within_cells(
    variants_df: DataFrame, free_bits: int, radius: int
) -> DataFrame:
    """Repartition by cell and emit the verified pairs that merge two previously separate components."""
    reach = (radius + 1) // 2
    spheres = [_hamming_sphere(range(free_bits), flips) for flips in range(reach + 1)]
    variant_counts_by_flips = np.array(_hamming_ball_sizes(free_bits, reach)[::-1])

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}
        for fingerprints, base_variants in _rebatch_by_cell(
            batches, free_bits, variant_counts_by_flips
        ):
            candidates = np.unique(
                np.sort(
                    _colliding_pairs(fingerprints, base_variants, spheres, radius),
                    axis=1,
                ),
                axis=0,
            )
            verified = candidates[
                _hamming_distance(candidates[:, 0], candidates[:, 1]) <= radius
            ]
            new_pairs = verified[
                np.array(
                    [_union_sets(parents, *pair) for pair in verified.tolist()], bool
                )
            ]
            if len(new_pairs):
                yield pa.record_batch(
                    {"source": new_pairs[:, 0], "target": new_pairs[:, 1]}
                )
            if len(parents) > MAX_UNION_FIND_SIZE:
                parents.clear()

    partitioned_df = repartition_by_keys(
        variants_df.select("fingerprint", "cell"), "cell"
    ).sortWithinPartitions("cell")
    return partitioned_df.mapInArrow(match_partition, "source bigint, target bigint")


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
    free_bits: int,
    variant_counts_by_flips: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch cell-sorted rows into chunks of whole cells, yielding fingerprints and their nearest in-cell variants."""

    def split_into_chunks(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        fingerprints, cells = rows
        if len(fingerprints):
            base_variants = (cells << free_bits) | (
                fingerprints & ((1 << free_bits) - 1)
            )
            cell_starts, _ = find_runs(cells)
            chunk_ids = (
                np.cumsum(
                    variant_counts_by_flips[
                        _hamming_distance(fingerprints, base_variants)
                    ]
                )[cell_starts]
                // MAX_CELL_VARIANTS
            )
            split_points = cell_starts[find_runs(chunk_ids)[0][1:]]
            yield from zip(
                np.split(fingerprints, split_points),
                np.split(base_variants, split_points),
            )

    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[1], rows[1, -1])])
        yield from split_into_chunks(complete)
    yield from split_into_chunks(pending)


def _colliding_pairs(
    fingerprints: np.ndarray,
    base_variants: np.ndarray,
    spheres: list[np.ndarray],
    radius: int,
) -> np.ndarray:
    """Pair the fingerprints that share a variant with one representative within ``radius // 2`` of that variant."""
    prefix_flips = _hamming_distance(fingerprints, base_variants)
    layers = [
        (
            used + extra,
            fingerprints[prefix_flips == used],
            base_variants[prefix_flips == used, None] ^ sphere,
        )
        for used in range(len(spheres))
        for extra, sphere in enumerate(spheres[: len(spheres) - used])
    ]
    inner_layers = [
        (origins, variants)
        for flips, origins, variants in layers
        if flips <= radius // 2
    ]
    join_keys, first_idx = np.unique(
        np.concatenate([variants.ravel() for _, variants in inner_layers]),
        return_index=True,
    )
    representatives = np.concatenate(
        [np.repeat(origins, variants.shape[1]) for origins, variants in inner_layers]
    )[first_idx]
    prefilter = HashPrefilter(join_keys.view(np.uint64))

    pairs = []
    for _, origins, variants in layers:
        rows, columns = np.nonzero(prefilter.passes(variants.view(np.uint64)))
        candidates = origins[rows]
        probe_keys = variants[rows, columns]
        key_idx = np.minimum(
            np.searchsorted(join_keys, probe_keys), len(representatives) - 1
        )
        is_match = (join_keys[key_idx] == probe_keys) & (
            representatives[key_idx] != candidates
        )
        pairs.append(
            np.column_stack([representatives[key_idx[is_match]], candidates[is_match]])
        )
    return np.concatenate(pairs)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_sets(parents: dict[int, int], left: int, right: int) -> bool:
    """Merge two sets in a union-find forest. Return False if the nodes were already in the same set."""

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    low, high = sorted((find_root(left), find_root(right)))
    parents[high] = low
    return low != high
