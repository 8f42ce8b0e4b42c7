from reelscore.operators.partitioning import repartition_small_scan, is_broadcastable


def test_repartitions_single_file_scan_unless_tiny(spark, tmp_path):
    def make_single_file_df(num_rows):
        path = str(tmp_path / str(num_rows))
        spark.range(0, num_rows, numPartitions=1).selectExpr(
            "id", "sha2(string(id), 256)"
        ).write.parquet(path)
        return spark.read.parquet(path)

    tiny_df = make_single_file_df(10)
    larger_df = make_single_file_df(50_000)
    assert repartition_small_scan(tiny_df, "id") is tiny_df
    assert (
        repartition_small_scan(larger_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_is_broadcastable_respects_broadcast_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert is_broadcastable(spark.range(10)) and not is_broadcastable(spark.range(1000))
