import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reelscore.llm.hamming import find_hamming_pairs
from reelscore.llm.queries import simhash_groups
from reelscore.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_df, read_records


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_within_radius(values, radius: int) -> dict:
    return find_connected_components(
        values,
        (pair for pair in combinations(set(values), 2) if distance(*pair) <= radius),
    )


def reference_components(texts: dict) -> dict:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    groups = group_within_radius(min_doc_ids, 3)
    return {
        doc_id: (value, min(min_doc_ids[other] for other in groups[value]))
        for doc_id, value in fingerprints.items()
    }


def generate_clustered_values(seed: int) -> list[int]:
    """Generate fingerprints by random walks of 1-5 bit flips per step, so many pairs fall near the radius boundary."""
    rng = random.Random(seed)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    return list(map(signed, values))


def collect_hamming_links(
    spark, values, radius: int, **options
) -> list[tuple[int, int]]:
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    return list(
        map(tuple, find_hamming_pairs(fingerprints_df, radius, **options).collect())
    )


@pytest.mark.parametrize("radius", range(5))
def test_hamming_pair_components_match_brute_force(spark, radius):
    values = generate_clustered_values(radius)
    edges = collect_hamming_links(spark, values, radius)
    assert all(distance(*edge) <= radius for edge in edges)
    assert find_connected_components(values, edges) == group_within_radius(
        values, radius
    )


def test_splitting_oversized_cells_preserves_components(spark):
    values = list(
        {value % 2**40 for value in generate_clustered_values(9)}
        | set(generate_clustered_values(10))
    )
    assert find_connected_components(
        values, collect_hamming_links(spark, values, 3, cell_variants=50_000)
    ) == group_within_radius(values, 3)


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    values = range(1024)
    edges = collect_hamming_links(spark, values, 3)
    # Each value has 175 neighbours within the radius.
    assert len(edges) < 5 * len(values) and len(
        find_connected_components(values, edges)[0]
    ) == len(values)


def test_groups_match_brute_force_with_many_exact_duplicates(spark, cluster_like):
    edited_texts = [
        generate_text(i % 7, 400).replace(" ", f" edit{i} ", i % 5) for i in range(100)
    ]
    texts = dict(
        enumerate(
            [
                *edited_texts,
                *[generate_text(0, 400).upper()] * 50,
                "one",
                "one two",
                "ONE\ttwo",
                "É",
                "é",
            ]
        )
    )
    expected = {
        doc_id: (signed(value), component_id)
        for doc_id, (value, component_id) in reference_components(texts).items()
    }
    docs = documents(spark, texts.items())
    assert (
        collect_by_doc_id(near_duplicate_groups(docs), "fingerprint", "component_id")
        == expected
    )
    assert set(collect_by_doc_id(drop_near_duplicates(docs), "text")) == {
        component_id for _, component_id in expected.values()
    }


def test_groups_edge_case_rows(odd_docs):
    component_ids = [1, 1, 1, 4, 4, 5, 5, 4, -6, 2**62, 8]
    expected = [
        (row[0], signed(reference_simhash(row[1])), component_id)
        for row, component_id in zip(make_edge_case_rows(), component_ids)
    ]
    assert_same_rows(near_duplicate_groups(odd_docs), expected)


def test_deduplicates_edge_case_rows(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "_document"),
        [(doc_id, "mine") for doc_id in (1, 4, 5, 5, -6, 2**62, 8)],
    )


def test_empty_input_has_no_groups(no_docs):
    assert (
        near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    expected = reference_components(
        {row["doc_id"]: row["text"] for row in read_records(corpus_dir, "documents")}
    )
    expected_rows = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, (value, component_id) in expected.items()
    ]
    assert_same_rows(simhash_groups(spark, corpus_dir), expected_rows)
