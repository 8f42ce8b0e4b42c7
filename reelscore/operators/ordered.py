"""Skew-resistant row numbering, running totals, as-of joins and quantiles.

A window partitioned by a key sends all of the key's rows to a single task. These operators range-partition
by key and sort order instead, which splits a large group across consecutive partitions. Each partition is
scanned independently, and a table of at most two rows per partition carries totals and values across the
partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from reelscore.functions.columns import ColumnLike
from reelscore.scratch import checkpoint


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str, start: int = 1
) -> DataFrame:
    """Add a global row number in the given order as the bigint column ``output_col``, beginning at ``start``."""
    # Checkpoint to pin the partition boundaries and local ids, which would change on recomputation.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_local": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition, as zipWithIndex does for its partition sizes.
    partition_stats = (
        partitioned.groupBy("_slice").agg(count("*"), F.min("_local")).collect()
    )
    offsets, next_row_number = {}, start
    for partition_id, row_count, min_local_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_local_id
        next_row_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        *df.columns, expr(f"_local + array({offsets_sql})[_slice]").alias(output_col)
    )


def prefix_scan_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute exclusive prefix sums and forward-filled values within each group, in ascending order.

    Each column ``c`` in ``sums`` adds ``c_before``, its sum over the group's preceding rows, and
    ``c_total``, its sum over the whole group. Each column ``c`` in ``carried`` adds ``c_before``, its
    last non-null value in the group's preceding rows.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", struct(*keys))
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    preceding_frame = local_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    new_cols = {}
    for name in sums:
        new_cols[f"{name}_before"] = _null_to_zero(
            F.sum(name).over(preceding_frame)
        ) + _null_to_zero(f"_earlier_{name}")
        new_cols[f"{name}_total"] = coalesce(
            f"_all_{name}", F.sum(name).over(full_frame)
        )
    for name in carried:
        new_cols[f"{name}_before"] = coalesce(
            last(name, ignorenulls=True).over(preceding_frame), f"_earlier_{name}"
        )

    carries = _boundary_carries(partitioned, order_by, sums, carried)
    joined = partitioned.join(broadcast(carries), ["_slice", "_group"], "left")
    return joined.select(
        *df.columns, *(column.alias(name) for name, column in new_cols.items())
    )


def _boundary_carries(
    partitioned: DataFrame,
    order_by: Sequence[str],
    sums: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Compute the cross-partition sums and carried values for the first and last group of each partition.

    Only these groups can span a partition boundary.
    """
    boundary_groups = partitioned.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("_edges")
    )
    partial_aggs = (
        partitioned.join(broadcast(boundary_groups), "_slice")
        .filter("array_contains(_edges, _group)")
        .groupBy("_slice", "_group")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                max_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
                for name in carried
            ),
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_frame = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return partial_aggs.select(
        "_slice",
        "_group",
        *(F.sum(name).over(preceding_frame).alias(f"_earlier_{name}") for name in sums),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in sums),
        *(
            last(name, ignorenulls=True).over(preceding_frame).alias(f"_earlier_{name}")
            for name in carried
        ),
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tiebreak: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same key, or to nulls if there is none.

    The match is the latest row at or before the left row's time, with ties going to the highest integer
    ``tiebreak``. With ``forward``, it is the earliest row at or after that time, with ties going to the lowest.
    Both sides are unioned and scanned in order, so the cost per key is the sum of their row counts rather
    than the product.
    """

    def to_sort_key(column: Column) -> Column:
        return bitwise_not(column) if forward else column

    # Left rows with a null key still differ by time, so range partitioning can spread them across partitions.
    left_rows = left.select(
        key,
        to_sort_key(unix_micros(left_time)).alias("_time"),
        lit(True).alias("_asks"),
        xxhash64(*left.columns).alias("_tiebreak"),
        struct(*left.columns).alias("_left"),
    )
    right_rows = right.dropna(subset=[key, right_time]).select(
        key,
        to_sort_key(unix_micros(right_time)).alias("_time"),
        lit(False).alias("_asks"),
        to_sort_key(col(tiebreak).cast("bigint")).alias("_tiebreak"),
        struct(*(name for name in right.columns if name != key)).alias("_right"),
    )
    unioned = left_rows.unionByName(right_rows, allowMissingColumns=True)
    scanned = prefix_scan_by_group(
        unioned, [key], ["_time", "_asks", "_tiebreak"], carried=["_right"]
    )
    return scanned.filter("_asks").select("_left.*", "_right_before.*")


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each distinct non-null value within its group.

    Returns the keys and the value with ``rows`` (its frequency), ``rows_before`` (the number of strictly
    lower values in the group) and ``rows_total`` (the number of non-null values in the group).
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows"))
    )
    return prefix_scan_by_group(counts, keys, [value_col], sums=["rows"])


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``count``, ``mean`` and a linearly interpolated quantile for each named probability.

    Spark's ``percentile`` gives the same results but collects a group's distinct values into a single buffer.
    """

    def value_at_sql(position: str) -> str:
        return f"max(CASE WHEN {position} BETWEEN rows_before AND rows_before + rows - 1 THEN {value_col} END)"

    def quantile(probability: float) -> Column:
        position = f"(rows_total - 1) * {float(probability)}D"
        low = value_at_sql(f"floor({position})")
        high = value_at_sql(f"ceil({position})")
        return expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    return (
        compute_value_ranks(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("count"),
            expr(f"sum(double({value_col}) * rows) / sum(rows)").alias("mean"),
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )


def _null_to_zero(value: ColumnLike) -> Column:
    return coalesce(value, lit(0))
