"""An exact Jaccard set similarity join that avoids comparing all pairs.

Two similar sets with a small overlap differ in very few elements, so each side enumerates the subsets that
could be that overlap, and the sides are joined on equal subsets. Sets with a large overlap have too many such
subsets, but they must share two of their few rarest elements (prefix filtering). In both cases, one common
element alone is not enough to produce a candidate pair.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from reelscore.operators.joins import lookup_join, salted_left_join
from reelscore.scratch import checkpoint

# Pairs that differ in at most this many elements are matched by subset signatures.
MAX_DROPPED = 2


def set_similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each distinct ``left_set`` and ``right_set`` pair whose Jaccard ``similarity`` meets the threshold.

    Each input is a single column of sorted arrays without duplicates. Null and empty sets match nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    unioned = (
        left.toDF("items")
        .withColumn("is_left", lit(True))
        .unionByName(right.toDF("items").withColumn("is_left", lit(False)))
    )
    sets = checkpoint(
        unioned.filter("size(items) > 0")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )

    signatures = _subset_signatures(sets, threshold)
    if threshold < 1:
        signatures = signatures.unionByName(_prefix_signatures(sets, threshold))
    candidates = candidate_pairs(checkpoint(signatures), threshold)
    overlaps = (
        candidates.join(
            sets.filter("is_left").selectExpr("id AS left_id", "items AS left_set"),
            "left_id",
        )
        .join(
            sets.filter("NOT is_left").selectExpr(
                "id AS right_id", "items AS right_set"
            ),
            "right_id",
        )
        .withColumn("shared", size(array_intersect("left_set", "right_set")))
        .withColumn("either", expr("size(left_set) + size(right_set) - shared"))
    )
    similar_pairs = overlaps.filter(_meets_threshold_sql("shared", "either", threshold))
    return similar_pairs.selectExpr(
        "left_set", "right_set", "shared / either AS similarity"
    )


def candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``left_id`` and ``right_id`` pairs that share a signature and could meet the threshold.

    ``most_shared`` is an upper bound on the overlap, based on the set's size and the signature's position in it.
    """
    left, right = (
        signatures.filter(col("is_left") == (side == "left")).select(
            "signature",
            *(
                col(name).alias(f"{side}_{name}")
                for name in ("id", "size", "most_shared")
            ),
        )
        for side in ("left", "right")
    )
    max_overlap = "least(left_most_shared, right_most_shared)"
    can_meet_threshold = _meets_threshold_sql(
        max_overlap, f"left_size + right_size - {max_overlap}", threshold
    )
    joined = salted_left_join(left, right, "signature", "left_id", "right_id")
    return joined.filter(can_meet_threshold).select("left_id", "right_id").distinct()


def _min_large_overlap(threshold: Fraction) -> int:
    """Return the smallest overlap at which similar sets can differ in more than ``MAX_DROPPED`` elements."""
    return math.ceil((MAX_DROPPED + 1) * threshold / (1 - threshold))


def _subset_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate one signature per possible overlap subset and per number of extra elements in the other set."""
    if threshold < 1:
        sets = sets.filter(size("items") < _min_large_overlap(threshold) + MAX_DROPPED)
    subset_levels = [
        sets.selectExpr(
            "id", "is_left", "items AS subset", "0 AS dropped", "0 AS first_free"
        )
    ]
    for num_dropped in range(1, MAX_DROPPED + 1):
        subset_levels.append(
            subset_levels[-1]
            .filter(
                _meets_threshold_sql(
                    "size(subset) - 1", "size(subset) + dropped", threshold
                )
            )
            .selectExpr("*", "posexplode(subset) AS (position, item)")
            .filter("position >= first_free")
            .withColumns(
                {
                    "subset": array_remove("subset", col("item")),
                    "dropped": lit(num_dropped),
                }
            )
            .selectExpr("id", "is_left", "subset", "dropped", "position AS first_free")
        )
    diff_sizes_sql = "IF(is_left, array(dropped, added), array(added, dropped))"
    return (
        reduce(DataFrame.unionByName, subset_levels)
        .withColumn("added", expr(f"explode(sequence(0, {MAX_DROPPED} - dropped))"))
        .filter(
            _meets_threshold_sql(
                "size(subset)", "size(subset) + dropped + added", threshold
            )
        )
        .withColumns(
            {"size": expr("size(subset) + dropped"), "most_shared": size("subset")}
        )
        .selectExpr(
            "id",
            "is_left",
            "size",
            "most_shared",
            f"xxhash64(subset, {diff_sizes_sql}) AS signature",
        )
    )


def _prefix_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate one signature per element pair of a large set that could be the rarest two shared with a similar set.

    If the threshold is so low that one shared element can be enough, the signatures are single elements.
    """
    large_sets = sets.filter(size("items") >= _min_large_overlap(threshold))
    elements = large_sets.selectExpr("id", "is_left", "explode(items) AS item")
    with_frequency = lookup_join(
        elements, elements.groupBy("item").count(), "item", salt_by="id"
    )
    items_by_frequency = expr(
        "sort_array(collect_list(struct(count, item))).item AS items"
    )
    sorted_sets = with_frequency.groupBy("id", "is_left").agg(items_by_frequency)

    num_rarer_shared = min(_min_large_overlap(threshold) - 1, 1)
    first_items_sql = "slice(items, 1, place)" if num_rarer_shared else "array(second)"
    return (
        sorted_sets.selectExpr(
            "*", "size(items) AS size", "posexplode(items) AS (place, second)"
        )
        .withColumn("most_shared", expr(f"size - place + {num_rarer_shared}"))
        .filter(_meets_threshold_sql("most_shared", "size", threshold))
        .withColumn("first", explode(expr(first_items_sql)))
        .selectExpr(
            "id",
            "is_left",
            "size",
            "most_shared",
            "xxhash64(first, second) AS signature",
        )
    )


def _meets_threshold_sql(numerator: str, denominator: str, threshold: Fraction) -> str:
    """Return SQL for ``numerator / denominator >= threshold``, using integer arithmetic to avoid rounding errors."""
    return f"({numerator}) * {threshold.denominator}L >= ({denominator}) * {threshold.numerator}L"
