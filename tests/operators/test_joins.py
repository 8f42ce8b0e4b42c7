import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reelscore.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
    salted_left_join,
)
from tests.support import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("cluster_like")


def make_skewed_df(spark, num_rows: int, id_col: str = "id"):
    """Build a DataFrame where half the rows have key 0, a few have a null key and the rest have unique keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 != 0 THEN id END AS key"
    return spark.range(0, num_rows, numPartitions=8).selectExpr(
        f"id AS {id_col}", key_expr
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_result(spark, how):
    df = make_skewed_df(spark, 10_000)
    lookup_df = spark.range(3000).selectExpr("id DIV 2 AS key", "id AS value")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how, salt_by="id"),
        df.join(lookup_df, "key", how),
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 200_000)
    lookup_df = df.groupBy("key").agg(F.max("id").alias("last"))
    assert largest_task_share(df.join(lookup_df, "key")) > 0.5
    assert largest_task_share(lookup_join(df, lookup_df, "key", salt_by="id")) < 0.25


def test_aqe_splits_skewed_partitions_in_unsalted_lookup_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = make_skewed_df(spark, 200_000)
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    assert "skew=true" not in get_executed_plan(
        df.join(lookup_df, "key").agg(F.sum("id"), F.sum("count"))
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(df, lookup_df, "key").agg(F.sum("id"), F.sum("count"))
    )


def test_salted_left_join_matches_plain_join_and_reduces_skew(spark):
    left_df = make_skewed_df(spark, 8000, "a")
    right_df = make_skewed_df(spark, 5000, "b")
    joined_df = salted_left_join(left_df, right_df, "key", "a", "b")
    checksum_exprs = ("count(*)", "count(b)", "sum(hash(a, b))")
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == left_df.join(right_df, "key", "left").selectExpr(*checksum_exprs).first()
    )
    assert largest_task_share(joined_df) < 0.5


def test_broadcasts_only_within_size_limit(spark):
    df = make_skewed_df(spark, 100)
    lookup_df = spark.range(50).toDF("key")
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(broadcast_if_small(lookup_df), "key")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        df.join(broadcast_if_small(lookup_df, max_bytes=100), "key")
    )


def test_prefilter_is_skipped_above_max_keys(spark):
    df = make_skewed_df(spark, 100)
    keys_df = spark.range(1, 4).toDF("key")
    assert_same_rows(prefilter_by_keys(df, keys_df, "key"), [(1, 1), (3, 3)])
    assert prefilter_by_keys(df, keys_df, "key", max_keys=2) is df
