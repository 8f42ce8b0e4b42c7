import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import make_df, to_sorted_rows


def make_failing_df(spark):
    return spark.range(0, 4, numPartitions=4).selectExpr(
        "IF(id = 3, raise_error('disk full'), id) AS id"
    )


def test_snapshot_write_overwrites_existing_rows(spark, warehouse):
    warehouse.snapshot("t").write(spark.range(3))
    warehouse.snapshot("t").write(spark.range(5, 7))
    assert to_sorted_rows(warehouse.snapshot("t").read()) == [(5,), (6,)]
    assert spark.read.parquet(warehouse.snapshot("t").current_path()).count() == 2


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.snapshot("t")
    table.write(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        table.write(make_failing_df(spark))
    assert to_sorted_rows(table.read()) == [(0,)]
    table.write(spark.range(2))
    assert [commit.number for commit in table.commits()] == [0, 1]


def test_batch_without_success_marker_is_ignored(spark, warehouse):
    log = warehouse.log("t")
    log.append(spark.range(1))
    no_marker_writer = spark.range(7, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{log.path}/000001-batch-0123abcd")
    assert (
        to_sorted_rows(log.read())
        == to_sorted_rows(spark.read.parquet(log.glob()))
        == [(0,)]
    )


def test_append_is_idempotent_per_commit_number(spark, warehouse):
    log = warehouse.log("t")
    log.append(spark.range(2), number=4)
    assert to_sorted_rows(log.append(make_failing_df(spark), number=4)) == [(0,), (1,)]
    assert log.next_number() == 5


def test_reading_missing_table_raises_file_not_found(warehouse):
    assert not warehouse.snapshot("t").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.snapshot("t").read()


def test_write_rejects_path_traversal_in_tag(spark, warehouse):
    with pytest.raises(ValueError, match="tag"):
        warehouse.snapshot("t").write(spark.range(1), tag="../x")


def test_upsert_defaults_to_last_write_wins(spark, warehouse):
    table = warehouse.keyed("t", ["key"])
    table.upsert(make_df(spark, "key int, value int", [(1, 10), (2, 20)]))
    table.upsert(make_df(spark, "key int, value int", [(1, None), (3, 30)]))
    assert to_sorted_rows(table.read()) == [(1, None), (2, 20), (3, 30)]
    assert to_sorted_rows(
        table.read(among=make_df(spark, "key int", [(1,), (9,)]))
    ) == [(1, None)]


def test_tombstone_supersedes_late_rows_after_compaction(spark, warehouse):
    table = warehouse.keyed("t", ["key"], desc("version"))
    table.fold_every = 2
    for change in [
        (1, 1, False),
        (1, 5, True),
        (2, 1, False),
        (3, 1, False),
        (1, 3, False),
        (2, 0, True),
    ]:
        table.upsert(
            make_df(spark, "key int, version int, gone boolean", [change]),
            deleted=col("gone"),
        )
    assert [(commit.number, commit.tag) for commit in table.live_commits()] == [
        (3, "since_0"),
        (5, "since_4"),
    ]
    assert to_sorted_rows(table.read()) == [(2, 1, False), (3, 1, False)]


def test_replace_writes_only_changed_rows(spark, warehouse):
    table = warehouse.keyed("t", ["key"])
    table.upsert(make_df(spark, "key int, value int", [(1, 10), (2, 20), (3, None)]))
    table.replace(
        table.read(),
        make_df(spark, "key int, value int", [(2, 21), (3, None), (4, 40)]),
    )
    assert to_sorted_rows(table.read()) == [(2, 21), (3, None), (4, 40)]
    assert {
        row.key for row in spark.read.parquet(table.commits()[-1].path).collect()
    } == {1, 2, 4}


def test_full_commit_resets_log_and_append_missing_skips_existing_keys(
    spark, warehouse
):
    log = warehouse.log("t")
    log.append(spark.range(3))
    log.append(spark.range(2, 4), tag="full")
    assert to_sorted_rows(log.append_missing(spark.range(1, 5), "id")) == [(1,), (4,)]
    assert (
        to_sorted_rows(log.read()) == [(1,), (2,), (3,), (4,)]
        and len(log.live_commits()) == 2
    )


def test_bucketed_table_handles_empty_commits_reopening_and_compaction(
    spark, warehouse
):
    def open_table():
        return warehouse.keyed("t", ["id"], bucket_by=["id"], buckets=4, fold_every=3)

    open_table().upsert(spark.range(0).withColumn("version", lit(0)))
    assert open_table().read(spark.range(2)).isEmpty()
    for version in (1, 2, 3):
        open_table().upsert(spark.range(version, 6).withColumn("version", lit(version)))
    assert (
        to_sorted_rows(open_table().read(spark.range(4))) == [(1, 1), (2, 2), (3, 3)]
        and open_table().read().count() == 5
    )
