"""Row offsets within a seeded shuffle of each group, computed without sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from reelscore.functions.columns import ColumnLike, unique_temp_column_names
from reelscore.operators.partitioning import shuffle_partitions
from reelscore.scratch import checkpoint

RANGES_PER_PARTITION = 4
# Up to this many rows, numbering them in a single task is faster than splitting them across tasks.
SMALL_GROUP_ROWS = 10_000


def add_shuffled_offsets(
    df: DataFrame,
    group_col: str,
    hash_keys: Sequence[ColumnLike],
    row_length: Column,
    output_col: str,
    seed: int,
) -> DataFrame:
    """Add each row's start offset within its group, with rows ordered by a seeded hash of ``hash_keys``.

    The offset is the exclusive prefix sum of ``row_length``. Hashes are uniform, so their leading bits split even the
    largest group into equal range buckets without sampling. Only the bucket totals go to a single task. A bucket
    that duplicate keys skew beyond one task's share of rows is salted, which gives the same result. ``df`` is read
    more than once and must be deterministic.
    """
    hash_col, bucket_col, base_col, count_col, offset_col = unique_temp_column_names(
        df, "rank", "cell", "base", "load", "within"
    )
    num_partitions = shuffle_partitions(df)
    range_bits = (RANGES_PER_PARTITION * num_partitions).bit_length()
    bucketed = df.withColumn(hash_col, xxhash64(lit(seed), *hash_keys))
    bucketed = bucketed.withColumn(
        bucket_col,
        struct(
            col(group_col).alias("group"),
            shiftright(hash_col, 64 - range_bits).alias("range"),
        ),
    )

    totals = checkpoint(
        bucketed.groupBy(bucket_col).agg(
            F.sum(row_length).alias(base_col), F.count("*").alias(count_col)
        )
    )
    base_offsets = totals.withColumn(
        base_col,
        _exclusive_prefix_sum(
            col(base_col), [col(bucket_col)["group"]], col(bucket_col)["range"]
        ),
    )
    total_rows, max_bucket_rows = (
        count or 0 for count in totals.agg(F.sum(count_col), F.max(count_col)).first()
    )
    skew_threshold = max(total_rows // num_partitions, SMALL_GROUP_ROWS)

    with_offsets = bucketed.join(
        base_offsets.filter(col(count_col) <= skew_threshold), bucket_col
    )
    with_offsets = with_offsets.withColumn(
        offset_col,
        _exclusive_prefix_sum(row_length, [bucket_col], hash_col, *hash_keys),
    )
    if max_bucket_rows > skew_threshold:
        # Safe to broadcast: there are fewer skewed buckets than partitions.
        skewed = bucketed.join(
            broadcast(base_offsets.filter(col(count_col) > skew_threshold)), bucket_col
        )
        with_offsets = with_offsets.unionByName(
            _add_salted_prefix_sum(skewed, row_length, bucket_col, hash_col, offset_col)
        )
    return with_offsets.withColumn(output_col, col(base_col) + col(offset_col)).drop(
        hash_col, bucket_col, base_col, count_col, offset_col
    )


def _exclusive_prefix_sum(
    value: Column, partition_by: Sequence[ColumnLike], *order_by: ColumnLike
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def _add_salted_prefix_sum(
    df: DataFrame, value: Column, partition_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add the ``_exclusive_prefix_sum``, salting ties to spread them across tasks. The checkpoint keeps salts stable."""
    (salt_col,) = unique_temp_column_names(df, "salt")
    num_salts = lit(RANGES_PER_PARTITION * shuffle_partitions(df))
    salted = checkpoint(
        df.withColumn(
            salt_col, pmod(xxhash64(monotonically_increasing_id()), num_salts)
        )
    )
    keys = [partition_col, order_col, salt_col]
    totals = salted.groupBy(*keys).agg(F.sum(value).alias(output_col))
    base_offsets = totals.withColumn(
        output_col,
        _exclusive_prefix_sum(col(output_col), [partition_col], order_col, salt_col),
    )
    return (
        salted.join(base_offsets, keys)
        .withColumn(
            output_col, col(output_col) + _exclusive_prefix_sum(value, keys, salt_col)
        )
        .drop(salt_col)
    )
