"""Decontamination tests using synthetic benchmark items and intentionally corrupted copies of them."""

import random

import numpy as np
import pytest

from reelscore.llm.cgk import PassageIndex, embed
from reelscore.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
    plain_words,
)
from reelscore.llm.long_items import ItemIndex, find_closest_passage
from reelscore.llm.queries import benchmark_contamination
from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support import assert_same_rows, make_df, read_records

ITEMS_SCHEMA = "item_id bigint, text string"


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["changed"], ["added", words[pos]]])
    return words


def min_substring_edit_distance(item: list[str], text: list[str]) -> int:
    """Return the minimum word-level edit distance between the item and any contiguous span of the text."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        previous_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (text_word != item_word),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_embedding_preserves_similarity():
    item = generate_text(0, 200).split()
    texts = [
        plain_words(" ".join(words).encode())
        for words in (item, ["added", *item], generate_text(1, 200).split())
    ]
    walk_seeds = np.random.default_rng(0).integers(2**63, size=50, dtype=np.uint64)
    original, shifted, unrelated = (
        words[embed(words, np.array([0]), 300, walk_seeds)] for words in texts
    )
    assert np.mean(original != shifted) < 0.3 and np.mean(original != unrelated) > 0.99


def test_search_meets_target_recall_without_false_positives():
    rng = random.Random(0)
    items = [generate_text(i, 5 + i).split() for i in range(70)]
    index = PassageIndex(
        [plain_words(" ".join(item).encode()) for item in items], 0.2, 0.99
    )
    expected_count = found_count = 0
    for trial in range(700):
        item_id, item = trial % 70, items[trial % 70]
        padding = (
            generate_text(rng.random(), rng.randrange(3) * 4).split() for _ in range(2)
        )
        text = [
            *next(padding),
            *apply_random_edits(item, len(item) // 5 + (trial >= 560) * 2, rng),
            *next(padding),
        ]
        matches = index.search(
            plain_words(" ".join(text).encode()), np.array([len(text)])
        )
        for matched_id, start, end, distance in matches:
            assert (
                matched_id == item_id
                and min_substring_edit_distance(item, text[start:end])
                <= distance
                <= len(item) // 5
            )
        expected_count += min_substring_edit_distance(item, text) <= len(item) // 5
        found_count += len(matches) > 0
    assert 560 <= expected_count < 700 and found_count >= 0.99 * expected_count


def test_finds_matches_regardless_of_case_punctuation_and_position(spark):
    item = f"{generate_text(1, 29)} été"
    words = item.split()
    texts = [
        item,
        f"{generate_text(2, 70_000)} “{item.upper().replace(' ', '!! ')}”",
        " ".join(["x", "y", *words[:10], *words[12:20], "new", *words[20:]]),
        " ".join(words[:15]),
        " ".join(words[15:]),
        " ".join(reversed(words)),
    ]
    result_df = find_contamination(
        documents(spark, texts, 1).orderBy("doc_id"),
        make_df(spark, ITEMS_SCHEMA, [(7, item)]),
    )
    expected = {
        0: [(7, 0, 30, 0)],
        1: [(7, 70_000, 70_030, 0)],
        2: [(7, 2, 31, 3)],
        3: [],
        4: [],
        5: [],
    }
    assert collect_by_doc_id(result_df, "matches") == expected


def test_find_closest_passage_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        item, text = (
            rng.choices(range(3), k=rng.randint(1, max_length))
            for max_length in (70, 120)
        )
        passage = find_closest_passage(
            np.array(item, np.uint64), np.array(text, np.uint64), len(item) // 3
        )
        assert (passage is not None) == (
            min_substring_edit_distance(item, text) <= len(item) // 3
        )
        if passage:
            start, end, distance = passage
            assert (
                distance
                == min_substring_edit_distance(item, text)
                == min_substring_edit_distance(item, text[start:end])
            )
            assert min_substring_edit_distance(item, text[start : end - 1]) > distance


def test_finds_items_longer_than_max_window_via_chunks():
    rng = random.Random(0)
    items = [generate_text(i, 18 + 4 * i).split() for i in range(20)]
    index = ItemIndex(
        [plain_words(" ".join(item).encode()) for item in items],
        0.2,
        0.999,
        max_window=20,
    )
    texts = [
        [
            *generate_text(-0.5, rng.randrange(3)).split(),
            *apply_random_edits(item, len(item) // 5 + 1, rng),
        ]
        for item in items * 5
    ]
    end_offsets = np.cumsum(list(map(len, texts)))
    actual = {}
    for item_id, start, _, distance in index.search(
        plain_words(" ".join(sum(texts, [])).encode()), end_offsets
    ):
        text_index = np.searchsorted(end_offsets, start, "right")
        assert item_id == text_index % 20
        actual[text_index] = min(distance, actual.get(text_index, distance))
    distances = {
        i: min_substring_edit_distance(items[i % 20], text)
        for i, text in enumerate(texts)
    }
    assert actual == {
        i: min_distance
        for i, min_distance in distances.items()
        if min_distance <= len(items[i % 20]) // 5
    }
    assert 20 < len(actual) < 80


def test_edit_threshold_applies_to_entire_long_item(spark):
    words = generate_text(1, 20_000).split()
    texts = [
        ["x", *words, "y"],
        words[:10_000],
        words[10_000:],
        words[:5000] + words[9000:],
    ]
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
    result_df = find_contamination(
        documents(spark, map(" ".join, texts), 1).orderBy("doc_id"), items_df
    )
    assert collect_by_doc_id(result_df, "matches") == {
        0: [(1, 1, 20_001, 0)],
        1: [],
        2: [],
        3: [(1, 0, 16_000, 4000)],
    }


def test_searches_large_benchmark_in_blocks(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(30)]
    docs_df = documents(
        spark, [" and ".join(text for _, text in items), generate_text(99, 50)]
    )
    result_df = find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), MatchSettings(block_bytes=1500)
    )
    assert collect_by_doc_id(result_df, "matches.item_id") == {
        0: list(range(30)),
        1: [],
    }


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    items = [
        (1, generate_text(5, 40)),
        (1, generate_text(5, 40)),
        (None, generate_text(4, 60)),
        (2, None),
        (3, ""),
        (4, "x"),
    ]
    result_df = find_contamination(odd_docs, make_df(spark, ITEMS_SCHEMA, items))
    assert result_df.count() == odd_docs.count()
    expected = [(4, [None]), (4, [None]), (None, [None]), (5, [1])]
    assert_same_rows(
        result_df.filter("contaminated").select("doc_id", "matches.item_id"), expected
    )
    clean_df = drop_contaminated(odd_docs, make_df(spark, ITEMS_SCHEMA, items))
    assert (
        clean_df.columns == odd_docs.columns
        and clean_df.filter("matches = 'mine'").count() == odd_docs.count() - 4
    )


def test_empty_tables_have_no_matches(spark, odd_docs, no_docs):
    assert find_contamination(
        no_docs, make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 20))])
    ).isEmpty()
    assert (
        drop_contaminated(odd_docs, make_df(spark, ITEMS_SCHEMA, [])).count()
        == odd_docs.count()
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError):
        MatchSettings(target_recall=1)


def test_flags_sample_documents_containing_benchmark_items(spark, corpus_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(row["text"]) for row in read_records(corpus_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_records(corpus_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert collect_by_doc_id(
        benchmark_contamination(spark, corpus_dir), "contaminated"
    ) == expected and any(expected.values())
