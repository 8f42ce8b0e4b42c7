from collections import Counter

import pytest

import corpus_pipeline
from reelscore.llm.corpus import read_documents
from reelscore.scratch import stage
from tests.llm.support import generate_text
from tests.support import assert_same_rows, make_df, read_records


def test_each_stage_produces_expected_output_on_sample_corpus(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    columns, outputs = docs.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, corpus_dir))
        outputs[name] = docs.collect()

    high_quality_ids = {row.doc_id for row in outputs["quality"]}
    labels = read_records(corpus_dir, "labels")
    assert sum(
        (row["doc_id"] in high_quality_ids) == row["quality"] for row in labels
    ) > 0.99 * len(labels)

    texts = [row.text for row in outputs["near_dedup"]]
    assert (
        len(texts)
        == len(set(texts))
        > 0.95 * len({row.text for row in outputs["quality"]})
    )

    benchmark_items = [row["text"] for row in read_records(corpus_dir, "benchmark")]
    clean_texts = {
        text for text in texts if not any(item in text for item in benchmark_items)
    }
    assert {row.text for row in outputs["decontamination"]} == clean_texts != set(texts)

    word_counts = {
        name: sum(len(row.text.split()) for row in rows)
        for name, rows in outputs.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], rel=0.03
    )
    assert set(Counter(row.doc_id for row in outputs["mixing"]).values()) == {1, 2}

    assert_same_rows(docs.select(columns), outputs["mixing"])
    assert len({(row.shard, row.slot) for row in outputs["sharding"]}) == len(
        outputs["mixing"]
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_input(spark, request, tmp_path, table):
    docs = request.getfixturevalue(table)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(
        spark, "doc_id bigint, quality int", [(4, 1), (None, 0), (5, None)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    make_df(
        spark, "item_id bigint, text string", [(1, generate_text(5, 40)), (2, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.drop("shard", "slot").columns == docs.drop("shard", "slot").columns
    assert {row.doc_id for row in result.collect()} == (
        {4, 5, -6, 8, 2**62} if table == "odd_docs" else set()
    )
