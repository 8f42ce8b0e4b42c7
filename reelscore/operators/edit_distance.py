"""An exact edit-distance similarity join that avoids comparing all pairs.

Each target is split into segments, which are assigned round-robin to a few groups. ``k`` edits affect at most ``k``
groups, so a text within ``k`` edits matches the target outside the segments of ``k`` groups, called the gaps. For
each combination of groups, both sides emit a signature of the remaining text, which serves as the join key.

Fewer groups mean fewer signatures to shuffle. ``k + 2`` groups are enough for a long text, because each group has
a segment in every third of it. A signature therefore spans the whole text, and a common prefix such as
"The Return of" does not make titles collide, as it would with single segments or n-grams as keys.

Texts that differ only inside the gaps, such as titles in a numbered series, still produce a hot signature. Their
gap contents must also be within ``k`` edits, so those contents are split recursively in the same way.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
)

from reelscore.operators.joins import find_hot_keys
from reelscore.operators.partitioning import repartition_by_keys
from reelscore.scratch import checkpoint, stage

# Up to this length a signature must cover most of the text to be selective, so each segment is its own group.
SHORT_TEXT_LENGTH = 18
SHORT_TEXT_SEGMENTS = 6
SEGMENTS_PER_GROUP = 3
# A signature with at most this many probes is joined directly, regardless of how many targets it has.
SMALL_PROBE_COUNT = 16


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return every ``probe`` and ``target`` pair within ``max_edits`` code-point edits, with its ``distance``.

    Each input must be a single column of distinct texts. A probe costs several times as much as a target, so
    pass the smaller side as ``probes``.
    """
    if not 1 <= max_edits < SHORT_TEXT_SEGMENTS:
        raise ValueError(
            f"max_edits must be from 1 to {SHORT_TEXT_SEGMENTS - 1}, got {max_edits}"
        )
    # Signatures are shuffled with the text's hash. A collision can only add a candidate that the distance check rejects.
    probes, targets = (
        side.toDF("text").selectExpr("xxhash64(text) AS id", "0L AS signature", "text")
        for side in (probes, targets)
    )
    # Reuse one shuffle of the targets for both signature generation and the final text lookup.
    targets = repartition_by_keys(targets.filter("text IS NOT NULL"), "id")
    return (
        _candidate_pairs(probes, targets, max_edits)
        .join(probes.selectExpr("id AS probe_id", "text AS probe"), "probe_id")
        .join(targets.selectExpr("id AS target_id", "text AS target"), "target_id")
        .select(
            "probe",
            "target",
            levenshtein("probe", "target", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct ``probe_id`` and ``target_id`` pairs that share a signature, recursively splitting hot signatures."""
    pairs_by_level = []
    while True:
        probes, targets = _signatures(probes, max_edits, max_edits), _signatures(
            targets, max_edits, 0
        )
        hot_signatures = _find_hot_signatures(probes, targets, max_edits)
        cold_probes = (
            probes
            if hot_signatures is None
            else probes.join(hot_signatures, "signature", "left_anti")
        )
        # Spark cannot estimate the number of signatures per text, so force a sort-merge join to prevent a broadcast.
        pairs_by_level.append(
            cold_probes.selectExpr("signature", "id AS probe_id")
            .hint("merge")
            .join(targets.selectExpr("signature", "id AS target_id"), "signature")
            .drop("signature")
        )
        if hot_signatures is None:
            return reduce(DataFrame.unionByName, pairs_by_level).distinct()
        probes, targets = (
            stage(side.join(hot_signatures, "signature", "left_semi").distinct())
            for side in (probes, targets)
        )


def _find_hot_signatures(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame | None:
    """Return the signatures that are hot on both sides and whose gaps can be split further, or None if there are none."""
    splittable_targets = targets.filter(length("text") > max_edits)
    hot_target_keys = checkpoint(find_hot_keys(splittable_targets, "signature", "id"))
    if hot_target_keys.isEmpty():
        return None
    probe_counts = (
        probes.join(broadcast(hot_target_keys), "signature", "left_semi")
        .groupBy("signature")
        .count()
    )
    hot_signatures = checkpoint(probe_counts.filter(col("count") > SMALL_PROBE_COUNT))
    return None if hot_signatures.isEmpty() else broadcast(hot_signatures)


def _signatures(texts: DataFrame, max_edits: int, max_length_delta: int) -> DataFrame:
    """For each gap layout, hash the text outside the gaps into ``signature`` and emit the gap contents as ``text``.

    The signatures cover every target the text could match if its gaps grew or shrank by at most
    ``max_length_delta`` characters in total.
    """
    # Long texts have the most gaps: one per masked segment, or one per interval left by the two unmasked groups.
    max_gaps = min(SEGMENTS_PER_GROUP * max_edits, 2 * SEGMENTS_PER_GROUP + 1)
    layouts = texts.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_gap_layouts(max_edits, max_length_delta, max_gaps)))
    )
    with_layouts = (
        repartition_by_keys(texts, "id")
        .withColumn(
            "growth", explode(lit(list(range(-max_length_delta, max_length_delta + 1))))
        )
        .withColumn("size", expr("length(text) - growth"))
        .filter("size >= 0")
        .withColumn("is_short", col("size") <= SHORT_TEXT_LENGTH)
        .join(broadcast(layouts), ["is_short", "growth"])
    )
    # Boundaries are defined on the target, so shift each one by the length change of the preceding gaps.
    boundaries = [
        f"int(cut_{n} * size DIV segments + shift_{n})" for n in range(2 * max_gaps)
    ]
    spans = list(pairwise(["0", *boundaries, "size + growth"]))
    substrings = [f"substr(text, {start} + 1, {end} - {start})" for start, end in spans]
    outside_gaps = ", ".join(substrings[::2])
    inside_gaps = ", ".join(substrings[1::2])
    # A negative-length gap only wastes a signature. This is common for short texts, so check just their few gaps.
    pruned = with_layouts.filter(
        " AND ".join(f"{start} <= {end}" for start, end in spans[1::2][:max_edits])
    )
    signature = f"xxhash64(signature, size, choice, {outside_gaps})"
    return pruned.selectExpr(
        "id", f"{signature} AS signature", f"concat({inside_gaps}) AS text"
    )


def _gap_layouts(
    max_edits: int, max_length_delta: int, max_gaps: int
) -> Iterator[dict]:
    """Yield one row per combination of masked groups (``choice``) and gap length deltas, independent of the data.

    A gap starts or ends before segment ``cut_n``, and ``shift_n`` is the total length change of the gaps up to there.
    Adjacent segments merge into one gap, and each row is padded to ``max_gaps`` with empty gaps at the end of the text.
    """
    schemes = [
        (True, SHORT_TEXT_SEGMENTS, SHORT_TEXT_SEGMENTS),
        (False, max_edits + 2, SEGMENTS_PER_GROUP * (max_edits + 2)),
    ]
    for is_short, num_groups, num_segments in schemes:
        for choice, masked_groups in enumerate(
            combinations(range(num_groups), max_edits)
        ):
            masked_segments = {
                segment
                for segment in range(num_segments)
                if segment % num_groups in masked_groups
            }
            boundaries = [
                i
                for i in range(num_segments + 1)
                if (i in masked_segments) != (i - 1 in masked_segments)
            ]
            padded_boundaries = boundaries + [num_segments] * (
                2 * max_gaps - len(boundaries)
            )
            for deltas in _gap_length_deltas(len(boundaries) // 2, max_length_delta):
                layout = {
                    "is_short": is_short,
                    "segments": num_segments,
                    "choice": choice,
                    "growth": sum(deltas),
                }
                for n, boundary in enumerate(padded_boundaries):
                    layout |= {
                        f"cut_{n}": boundary,
                        f"shift_{n}": sum(deltas[: (n + 1) // 2]),
                    }
                yield layout


def _gap_length_deltas(num_gaps: int, budget: int) -> list[tuple[int, ...]]:
    """Enumerate all tuples of per-gap length changes whose absolute values sum to at most ``budget``."""
    if not num_gaps:
        return [()]
    return [
        (first, *rest)
        for first in range(-budget, budget + 1)
        for rest in _gap_length_deltas(num_gaps - 1, budget - abs(first))
    ]
