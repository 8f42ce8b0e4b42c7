import random
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import xxhash64

from reelscore.llm import de_bruijn, edge_shuffle
from reelscore.llm.edge_shuffle import ShuffleSettings, apply_to_edge_buckets
from reelscore.llm.hashing import window_hashes
from reelscore.llm.queries import repeated_span_removals
from reelscore.llm.statements import REPEATED_SPAN_REMOVALS_SQL
from reelscore.llm.substrings import remove_repeated_spans
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

THREE_HOP_ROUTING = ShuffleSettings(chunk_edges=37, bucket_bytes=200, hop_bits=2)


def reference_span_removal(texts: dict[int, str], window: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            " ".join(w for pos, w in enumerate(words) if pos not in removed),
        )
    return results


def generate_overlapping_texts(seed: int) -> dict[int, str]:
    """Build texts from slices of a few passages, some periodic, so de Bruijn graph paths branch, overlap and cycle."""
    rng = random.Random(seed)
    passages = [generate_text(i, 30).split() for i in range(4)] + [
        ["a"] * 30,
        ["a", "b", "A"] * 10,
    ]

    def sample_fragment() -> list[str]:
        return (
            rng.choice(passages)[rng.randrange(12) : rng.randrange(8, 31)]
            + generate_text(rng.random(), rng.randrange(3)).split()
        )

    return {
        doc_id: " ".join(
            word for _ in range(rng.randrange(5)) for word in sample_fragment()
        )
        for doc_id in rng.sample(range(-99, 99), 60)
    }


def run_span_removal(
    spark, texts: dict[int, str], window: int, **options
) -> dict[int, tuple]:
    return collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts.items()), window, **options),
        "n_words",
        "n_removed",
        "kept_text",
    )


@pytest.mark.parametrize(
    ("window", "routing"),
    [
        (1, ShuffleSettings(chunk_edges=500)),
        (5, THREE_HOP_ROUTING),
        (20, ShuffleSettings()),
    ],
)
def test_span_removal_matches_brute_force(spark, cluster_like, window, routing):
    texts = generate_overlapping_texts(window)
    assert run_span_removal(
        spark, texts, window, routing=routing
    ) == reference_span_removal(texts, window)


def test_hash_collisions_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(
        edge_shuffle,
        "window_hashes",
        lambda words, width: window_hashes(words, width) >> 58 << 58,
    )
    texts = generate_overlapping_texts(0)
    assert run_span_removal(
        spark, texts, 8, routing=ShuffleSettings(chunk_edges=50)
    ) == reference_span_removal(texts, 8)


def test_paths_are_compacted_between_branch_points(spark):
    passage = generate_text(0, 500).split()
    texts = [passage, ["before", *passage, "after"], passage[:100]]
    texts_df = documents(spark, map(" ".join, texts), 1).selectExpr(
        "doc_id AS doc", "binary(text) AS text"
    )
    shared_by_all = [(0, 0, 100), (1, 1, 100), (2, 0, 100)]
    shared_by_two = [(0, 81, 419), (1, 82, 419)]
    assert_same_rows(
        de_bruijn.find_repeated_paths(texts_df, 20), shared_by_all + shared_by_two
    )


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    texts = [
        f"{generate_text(i, 5)} own{i} {generate_text(-1.5, 55)} end{i}"
        for i in range(600)
    ]
    removed = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts)), "removed"
    )
    assert removed == {0: [], **{doc_id: [(6, 61)] for doc_id in range(1, 600)}}


def test_no_bucket_receives_all_occurrences_of_hot_edge(spark):
    def max_edge_count(bucket):
        return pa.table(
            {"walks": [np.unique(bucket.hashes, return_counts=True)[1].max()]}
        )

    texts_df = spark.range(10_000).selectExpr("id AS doc", "binary('hot') AS text")
    shuffle_settings = ShuffleSettings(chunk_edges=40, bucket_bytes=120, hop_bits=4)
    assert max(
        apply_to_edge_buckets(
            texts_df, 1, max_edge_count, "walks bigint", shuffle_settings
        ).collect()
    ) == (40,)


def test_handles_edge_case_and_empty_input(odd_docs, no_docs):
    deduped_df = remove_repeated_spans(odd_docs)
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, count, 30 if (doc_id, count) == (5, 30) else 0, "mine")
        for doc_id, count in word_counts
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "_document"), expected
    )
    assert remove_repeated_spans(no_docs).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            repeated_span_removals(spark, corpus_dir),
            connection.sql(REPEATED_SPAN_REMOVALS_SQL).fetchall(),
        )


def test_versions_with_same_doc_id_do_not_share_path(spark):
    words = generate_text(1, 61).split()
    # One version's matching span ends where the other's begins, so together they could be mistaken for a full duplicate.
    versions = [
        " ".join([*words[:pos], "changed", *words[pos + 1 :]]) for pos in (20, 40)
    ]
    deduped_df = remove_repeated_spans(
        documents(spark, [(1, " ".join(words)), (2, versions[0]), (2, versions[1])])
    )
    assert [row.kept_text for row in deduped_df.filter("doc_id = 2").collect()] == [
        "changed",
        "changed",
    ]


def test_matches_brute_force_with_duplicate_doc_ids(spark):
    rows = [
        (doc_id % 3, text) for doc_id, text in generate_overlapping_texts(1).items()
    ]
    output_rows = (
        remove_repeated_spans(documents(spark, rows + rows[:10]), 5)
        .orderBy("doc_id", xxhash64("text"))
        .collect()
    )
    results = {
        (row.doc_id, row.text): (row.n_words, row.n_removed, row.kept_text)
        for row in output_rows
    }
    expected = reference_span_removal(
        {i: text for i, (_, text) in enumerate(results)}, 5
    )
    assert len(output_rows) == 70 and list(results.values()) == list(expected.values())


@contextmanager
def bucket_traffic(spark):
    """Yield accumulators that count the input bytes and output rows of functions passed to applyInArrow."""
    input_bytes = spark.sparkContext.accumulator(0)
    output_rows = spark.sparkContext.accumulator(0)
    original_apply = GroupedData.applyInArrow

    def instrumented_apply(grouped_data, func, schema):
        def wrapper(bucket):
            result = func(bucket)
            input_bytes.add(bucket.nbytes)
            output_rows.add(result.num_rows)
            return result

        return original_apply(grouped_data, wrapper, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GroupedData, "applyInArrow", instrumented_apply)
        yield input_bytes, output_rows


def test_most_unique_ngrams_are_not_shuffled(spark):
    texts = {
        doc_id: " ".join(f"w{doc_id}_{pos}" for pos in range(2000))
        for doc_id in range(20)
    }
    with bucket_traffic(spark) as (input_bytes, _):
        assert run_span_removal(spark, texts, 20) == reference_span_removal(texts, 20)
    assert 0 < input_bytes.value < 3 * 40_000


def test_long_duplicate_does_not_emit_one_row_per_word(spark):
    texts = dict.fromkeys(
        (-(2**63), 2**63 - 1), " ".join(f"w{pos}" for pos in range(70_000))
    )
    with bucket_traffic(spark) as (_, output_rows):
        assert run_span_removal(spark, texts, 20) == reference_span_removal(texts, 20)
    assert 0 < output_rows.value < 70_000 / 2


def test_finds_single_repeated_window_at_any_offset(spark):
    passages = [" ".join(f"p{i}_{pos}" for pos in range(20)) for i in range(200)]
    texts = {
        doc_id: " ".join(
            [*(f"w{doc_id}_{pos}" for pos in range(7 * doc_id)), passages[doc_id]]
        )
        for doc_id in range(200)
    }
    texts[100 << 40] = texts[-1] = " ".join(passages)
    assert run_span_removal(spark, texts, 20) == reference_span_removal(texts, 20)


def test_words_differing_in_any_byte_are_distinct(spark):
    # Synthetic words with control characters, covering the length boundaries where the hashing logic changes.
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(19)
        for suffix_len in range(19)
        for char in "a\x00\x08\x0e!é"
    }
    texts = {
        1: " \t\n\v\f\r".join(sorted(words)),
        2: "\n".join(sorted(words, reverse=True)),
    }
    assert run_span_removal(spark, texts, 1) == reference_span_removal(texts, 1)
