from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import collect_list, count, expr, spark_partition_id

from reelscore.llm.queries import shard_assignments
from reelscore.llm.sharding import (
    Shard,
    assign_shards,
    shard_for_key,
    uniform_layout,
    write_shards,
)
from reelscore.llm.shuffling import add_shuffled_offsets
from tests.llm.support import collect_by_doc_id, uses_python_udf
from tests.support import assert_same_rows

NUM_KEYS = 30_000


def count_shard_transitions(spark, old_layout, new_layout) -> Counter:
    """Count the keys for each (old shard, new shard) pair across two layouts."""
    pairs_df = spark.range(NUM_KEYS).select(
        shard_for_key("id", old_layout).alias("old"),
        shard_for_key("id", new_layout).alias("new"),
    )
    return Counter(map(tuple, pairs_df.collect()))


def assert_contiguous_slots(sharded_df) -> None:
    for (slots,) in (
        sharded_df.groupBy("shard").agg(collect_list("slot")).drop("shard").collect()
    ):
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 3, 4, 8, 13, 24])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark, shards):
    transitions = count_shard_transitions(
        spark, uniform_layout(shards), uniform_layout(shards + 1)
    )
    assert all(new in (old, shards) for old, new in transitions)
    sizes = Counter(new for _, new in transitions.elements())
    assert [sizes[shard] for shard in range(shards + 1)] == pytest.approx(
        [NUM_KEYS / (shards + 1)] * (shards + 1), rel=0.12
    )


def test_shard_sizes_follow_weights_and_keys_move_only_to_reweighted_subtrees(spark):
    old_layout = [Shard(i, f"r{i // 6}", f"k{i // 2}", 1 + i % 3) for i in range(18)]
    new_layout = [replace(old_layout[0], weight=5), *old_layout[1:]]
    transitions = count_shard_transitions(spark, old_layout, new_layout)
    sizes = Counter(new for _, new in transitions.elements())
    assert [sizes[shard.number] for shard in new_layout] == pytest.approx(
        [NUM_KEYS * s.weight / 40 for s in new_layout], rel=0.15
    )
    for old, new in (
        (old_layout[old], old_layout[new]) for old, new in transitions if old != new
    ):
        level = next(
            level
            for level in ("region", "rack", "number")
            if getattr(old, level) != getattr(new, level)
        )
        assert getattr(new, level) == getattr(old_layout[0], level)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, settings):
    sharded_df = assign_shards(spark.range(3000), uniform_layout(5), "id")
    assert_contiguous_slots(sharded_df)
    expected = sharded_df.toArrow()
    settings({"spark.sql.shuffle.partitions": "37"})
    assert_same_rows(
        assign_shards(spark.range(3000).repartition(3), uniform_layout(5), "id"),
        expected,
    )


def test_hot_key_is_spread_across_partitions(spark, cluster_like):
    df = spark.range(20_000).selectExpr("IF(id % 2 = 0, NULL, id) AS doc_id", "id")
    sharded_df = assign_shards(df, uniform_layout(2), tiebreak=["id"])
    assert_contiguous_slots(sharded_df)
    assert (
        max(
            Counter(
                row[0]
                for row in sharded_df.select(spark_partition_id(), "slot").collect()
            ).values()
        )
        < 5000
    )


def test_assigns_slots_to_all_edge_case_rows(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, uniform_layout(3))
    assert (
        sharded_df.columns == odd_docs.columns
        and sharded_df.filter("_rank = 'mine'").count() == odd_docs.count()
    )
    assert_contiguous_slots(sharded_df)
    assert sharded_df.filter("doc_id = 4").selectExpr(
        "count(DISTINCT shard)", "max(slot) - min(slot)"
    ).first() == (1, 1)
    assert assign_shards(no_docs, uniform_layout(3)).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "k", 0)], [Shard(0, "r", "k"), Shard(0, "r", "l")]]
)
def test_rejects_invalid_layouts(layout):
    with pytest.raises(ValueError):
        shard_for_key("id", layout)


def test_shards_sample_corpus_without_python_udfs(spark, corpus_dir):
    sharded_df = shard_assignments(spark, corpus_dir)
    assert_contiguous_slots(sharded_df)
    shard_pairs = collect_by_doc_id(sharded_df, "shard", "grown_shard").values()
    assert {old for old, _ in shard_pairs} == set(range(24)) and {
        new for old, new in shard_pairs if old != new
    } == {24}
    assert not uses_python_udf(sharded_df)


def test_duplicate_rows_span_partitions_and_get_consecutive_slots(spark, cluster_like):
    df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 1, id) AS doc_id", "'mine' AS `dotted.name`", "0 AS _slice"
    )
    sharded_df = assign_shards(df, uniform_layout(2))
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    assert_contiguous_slots(sharded_df)
    duplicates = (
        sharded_df.select("doc_id", "slot", spark_partition_id().alias("task"))
        .filter("doc_id = 1")
        .collect()
    )
    assert (
        max(row.slot for row in duplicates) - min(row.slot for row in duplicates) + 1
        == len(duplicates)
        == 30_001
    )
    assert max(Counter(row.task for row in duplicates).values()) < 10_000


def test_splitting_duplicate_rows_across_partitions_preserves_offsets(spark, settings):
    df = (
        spark.range(30_000)
        .selectExpr("IF(id % 2 = 0, NULL, id) AS id")
        .selectExpr("id", "id % 3 AS group")
    )

    def compute_offsets(num_partitions: int):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        return add_shuffled_offsets(
            df, "group", ["id"], expr("coalesce(id % 7, 3)"), "at", seed=0
        ).toArrow()

    expected = compute_offsets(1)
    assert_same_rows(compute_offsets(8), expected)


def test_writes_shards_as_part_files_in_slot_order(odd_docs, no_docs, tmp_path):
    sharded_df = assign_shards(odd_docs, uniform_layout(2))
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_part=3)
    for shard, row_count in sharded_df.groupBy("shard").agg(count("*")).collect():
        for part, start in enumerate(range(0, row_count, 3)):
            (file,) = tmp_path.glob(f"shards/shard={shard}/part={part}/*.parquet")
            assert (
                pq.ParquetFile(file).read()["slot"].to_pylist()
                == list(range(row_count))[start : start + 3]
            )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, f"{tmp_path}/shards")
    write_shards(assign_shards(no_docs, uniform_layout(2)), f"{tmp_path}/none")
    assert not list(tmp_path.glob("none/shard=*"))
