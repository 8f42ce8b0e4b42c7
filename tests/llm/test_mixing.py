import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from reelscore.llm.columns import word_count
from reelscore.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    allocate_shard_quotas,
)
from reelscore.llm.queries import source_mix
from tests.llm.support import make_edge_case_rows, uses_python_udf
from tests.support import assert_same_rows, make_df, read_records

CYCLIC_RECIPE = MixConfig(
    cyclic_weights((5, 2, 1)), budget_share=1.5, max_epochs=2, shards=3
)


def reference_quotas(targets: dict, num_blocks: int, num_shards: int) -> Counter:
    """Allocate blocks one at a time using the Sainte-Lague (highest quotient) method."""
    allocated, quotas = Counter(), Counter()
    for shard in range(num_shards):
        for _ in range(
            num_blocks * shard // num_shards, num_blocks * (shard + 1) // num_shards
        ):
            next_source = min(
                targets,
                key=lambda source: (
                    -targets[source] / (2 * allocated[source] + 1),
                    source,
                ),
            )
            allocated[next_source] += 1
            quotas[next_source, shard] += 1
    return quotas


def reference_targets(sizes: dict) -> dict:
    """Compute per-source targets, capping each at twice its size and redistributing the excess by weight."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_df, texts_by_source) -> None:
    sizes = Counter()
    for source, text in texts_by_source:
        sizes[source] += len((text or "").encode().split())
    totals = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), expr("max(taken - 2 * size)")
    )
    totals = totals.collect()
    assert {row.source: row.source_size for row in totals} == dict(sizes)
    assert {row.source: row.target for row in totals} == pytest.approx(
        reference_targets(sizes)
    )
    assert all(
        taken == pytest.approx(target, rel=0.01, abs=1) and excess <= 0
        for *_, target, taken, excess in totals
    )


@pytest.mark.parametrize(
    ("sources", "blocks", "shards"), [(1, 5, 2), (7, 3, 4), (12, 1000, 7), (60, 200, 3)]
)
def test_quotas_match_highest_quotient_reference(spark, sources, blocks, shards):
    rng = random.Random(sources)
    targets = {
        f"s{i:02}": float(rng.choice([1, 1, 3, 5, 40, 333])) for i in range(sources)
    }
    quotas_df = allocate_shard_quotas(
        make_df(spark, "source string, target double", targets.items()), blocks, shards
    )
    assert +Counter(
        {(row.source, row.shard): row.quota for row in quotas_df.collect()}
    ) == reference_quotas(targets, blocks, shards)


def test_each_shard_matches_weights_with_skewed_source(spark, cluster_like):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "elt(int(greatest(id % 6 - 1, 1)), 'a', 'b', 'c', 'd') AS source",
    )
    config = MixConfig(
        named_weights({"a": 1, "b": 2, "c": 1}),
        budget_share=0.5,
        max_epochs=3,
        shards=4,
        block_tokens=64,
    )
    size_col = col("doc_id") % 97
    plan_df = plan_mix(docs, config, size_col)
    tokens_df = (
        plan_df.select("source", inline("pieces"))
        .groupBy("shard")
        .pivot("source", list("abcd"))
        .sum("tokens")
    )
    unit_tokens = 0.5 * sum(doc_id % 97 for doc_id in range(6000)) / 16
    assert [list(row[1:]) for row in tokens_df.fillna(0).collect()] == [
        pytest.approx([unit_tokens, 2 * unit_tokens, unit_tokens, 0], abs=128)
    ] * 4
    # No document is repeated until every document from its source has been used.
    assert plan_df.filter(
        "source = 'b' AND taken < size OR source != 'b' AND taken > size"
    ).isEmpty()

    assert_same_rows(
        plan_mix(docs.repartition(5), config, size_col).drop("pieces"),
        plan_df.drop("pieces"),
    )
    expected_counts = plan_df.selectExpr(
        "doc_id", "bigint(round(try_divide(taken, size))) AS count"
    ).filter("count > 0")
    assert_same_rows(
        mix_documents(docs, config, size_col).groupBy("doc_id").count(), expected_counts
    )


def test_different_seeds_sample_different_documents(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a' AS source")
    configs = (
        MixConfig(named_weights({"a": 1}), budget_share=0.5, seed=seed)
        for seed in (1, 2)
    )
    first, second = (
        {row.doc_id for row in mix_documents(docs, config, lit(1)).collect()}
        for config in configs
    )
    assert len(first) == len(second) == 200 and 70 < len(first & second) < 130


def test_mixes_edge_case_rows(odd_docs):
    plan_df = plan_mix(odd_docs, CYCLIC_RECIPE, word_count("text"))
    assert (
        plan_df.filter("weight = 'mine' AND _plan = 'mine'").count() == odd_docs.count()
    )
    assert_meets_targets(
        plan_df, ((source, text) for _, text, _, source in make_edge_case_rows())
    )
    assert (
        mix_documents(odd_docs, CYCLIC_RECIPE, word_count("text")).columns
        == odd_docs.columns
    )


def test_empty_input_and_blank_documents_select_no_tokens(odd_docs, no_docs):
    assert plan_mix(no_docs, CYCLIC_RECIPE, word_count("text")).isEmpty()
    blank_plan_df = plan_mix(
        odd_docs.filter("doc_id IN (1, 2, 3)"), CYCLIC_RECIPE, word_count("text")
    )
    assert_same_rows(
        blank_plan_df.select("size", "source_size", "target", "taken"),
        [(0, 0, 0.0, 0)] * 3,
    )


def test_sample_corpus_meets_targets_without_python_udfs(spark, corpus_dir):
    plan_df = source_mix(spark, corpus_dir)
    assert_meets_targets(
        plan_df,
        ((row["source"], row["text"]) for row in read_records(corpus_dir, "documents")),
    )
    assert not uses_python_udf(plan_df)
