from reelscore.operators.merge import upsert
from tests.support import assert_same_rows, make_df


def test_upsert_overwrites_provided_columns_including_nulls_and_preserves_others(spark):
    target_df = make_df(
        spark, "key int, value int, note string", [(1, 10, "a"), (2, 20, "b")]
    )
    updates_df = make_df(spark, "key int, value int", [(2, None), (3, 30)])
    merged_df = upsert(target_df, updates_df, "key")
    assert_same_rows(merged_df, [(1, 10, "a"), (2, None, "b"), (3, 30, None)])
    assert_same_rows(upsert(merged_df, updates_df, "key"), merged_df)
