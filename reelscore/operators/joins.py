"""Skew-resistant equi-joins that salt hot keys, and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from reelscore.functions.columns import unique_temp_column_names
from reelscore.operators.partitioning import (
    is_broadcastable,
    shuffle_partitions,
    repartition_by_keys,
)
from reelscore.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_PREFILTER_KEYS = 1_000_000
# Target rows per salt bucket of a hot key. Key frequencies are estimated by sampling one row in SAMPLE_EVERY.
ROWS_PER_SALT = 1000
SAMPLE_EVERY = 100
MAX_HOT_KEYS = 10_000
# More salts per shuffle partition than this would only replicate more rows.
SALTS_PER_PARTITION = 8


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint only if its measured size is within ``max_bytes``.

    Use this for a join side that is usually tiny but whose size Spark estimates from a large source table.
    Without the hint, Spark would shuffle the other side before learning the actual size.
    """
    df = checkpoint(df)
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return broadcast(df) if size_bytes <= max_bytes else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_PREFILTER_KEYS
) -> DataFrame:
    """Filter out, at scan time, the rows that cannot match in a later join with ``keys_df``.

    The filter is a broadcast semi-join on at most ``max_keys`` key hashes. If ``keys_df`` has more rows, or
    ``df`` is small enough to broadcast, ``df`` is returned unchanged and the later join does the filtering.
    """
    if is_broadcastable(df) or keys_df.count() > max_keys:
        return df
    key_hashes = keys_df.select(xxhash64(key).alias("_wanted"))
    return df.join(broadcast(key_hashes), xxhash64(key) == col("_wanted"), "left_semi")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salt_by: str | None = None,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with one or a few rows per key.

    If ``salt_by`` names a column that varies within a key, hot keys are detected and salted. Detection reads
    the key column again, so it is best when ``df`` comes from a scan or a checkpoint. Otherwise, pass as
    ``hot_in`` a cheaper DataFrame with the same key and ``salt_by`` columns and the same hot keys.

    With or without salting, the join is eligible for adaptive query execution (AQE) skew handling. AQE splits
    skewed partitions only if both sides come directly from a shuffle and no later step relies on the join's
    partitioning, which rules out a ``lookup`` that was just grouped by the same key. Adding the key's hash to
    the join keys satisfies both conditions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_col, salt_col = unique_temp_column_names(df, "key_hash", "salt")
    left, right = (side.withColumn(hash_col, xxhash64(*keys)) for side in (df, lookup))
    if salt_by and not (is_broadcastable(df) or is_broadcastable(lookup)):
        sample_source = (
            left if hot_in is None else hot_in.withColumn(hash_col, xxhash64(*keys))
        )
        left, right = _salt(
            left,
            right,
            find_hot_keys(sample_source, hash_col, salt_by),
            salt_by,
            salt_col,
        )
        keys.append(salt_col)
    return left.join(right, [hash_col, *keys], how).drop(hash_col, salt_col)


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many left join in which a key may be hot on both sides.

    Both sides are salted, which splits the matches of such a key into a grid of independently joined buckets.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(key))
        for side in (left, right.dropna(subset=[key]))
    )
    hot_left = find_hot_keys(left, "_key_hash", left_id)
    hot_right = find_hot_keys(right, "_key_hash", right_id)
    left, right = _salt(left, right, hot_left, left_id, "_row")
    right, left = _salt(right, left, hot_right, right_id, "_column")

    join_keys = [key, "_row", "_column"]
    flagged_right = repartition_by_keys(
        right.drop("_key_hash").withColumn("_matched", lit(True)), *join_keys
    )
    joined = repartition_by_keys(
        left.join(broadcast(hot_right), "_key_hash", "left"), *join_keys
    ).join(flagged_right, join_keys, "left")
    # A replicated left row always has a match in some bucket, so drop its unmatched copies from empty buckets.
    return joined.filter("_matched OR _parts IS NULL").drop(
        "_key_hash", "_row", "_column", "_parts", "_matched"
    )


def find_hot_keys(df: DataFrame, hash_col: str, row_id: str) -> DataFrame:
    """Return the frequent values of a bigint column, each with its number of salt buckets in ``_parts``.

    The result is capped at ``MAX_HOT_KEYS`` rows so that it can be broadcast. Sampling only affects
    partitioning, never the join result. It is hash-based, so both sides of a join and any retried tasks
    see the same sample.
    """
    sample = df.filter(f"pmod(xxhash64({row_id}, 'sample'), {SAMPLE_EVERY}) = 0")
    num_salts_sql = f"least(ceil(count(*) * {SAMPLE_EVERY} / {ROWS_PER_SALT}), {SALTS_PER_PARTITION * shuffle_partitions(df)})"
    hot_keys = (
        sample.groupBy(hash_col)
        .agg(expr(num_salts_sql).alias("_parts"))
        .filter("_parts > 1")
    )
    return hot_keys.orderBy(desc("_parts"), hash_col).limit(MAX_HOT_KEYS)


def _salt(
    skewed: DataFrame,
    replicated: DataFrame,
    hot_keys: DataFrame,
    row_id: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed`` row to one of its key's salt buckets, and copy each ``replicated`` row to all of them."""
    hash_col, num_salts_col = hot_keys.columns[0], *unique_temp_column_names(
        skewed, "parts"
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        joined = side.join(
            broadcast(hot_keys.toDF(hash_col, num_salts_col)), hash_col, "left"
        )
        return joined.withColumn(salt_col, expr(salt_sql)).drop(num_salts_col)

    return (
        add_salt(skewed, f"pmod(xxhash64({row_id}), coalesce({num_salts_col}, 1))"),
        add_salt(
            replicated, f"explode(sequence(0L, coalesce({num_salts_col}, 1) - 1))"
        ),
    )
