import pytest
from pyspark.sql.functions import desc

from reelscore.operators.ranking import first_per_group, top_k_per_group
from tests.support import assert_same_rows, get_executed_plan, make_df


def make_parity_df(spark):
    return spark.range(0, 100, numPartitions=4).selectExpr("id % 2 AS key", "id")


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(make_parity_df(spark), ["key"], [desc("id")], 2)
    assert_same_rows(top_k_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_k_df)


def test_top_k_uses_salting_for_large_k(spark, settings):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    top_k_df = top_k_per_group(make_parity_df(spark), ["key"], ["id"], 3)
    assert_same_rows(
        top_k_df, [(value % 2, value, value // 2 + 1) for value in range(6)]
    )
    assert "xxhash64" in get_executed_plan(top_k_df)


def test_null_keys_form_a_group(spark):
    df = make_df(spark, "key int, v int", [(None, 2), (None, 1), (1, 3)])
    assert_same_rows(first_per_group(df, ["key"], ["v"]), [(None, 1), (1, 3)])


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        top_k_per_group(spark.range(1), [], ["id"], 0)
