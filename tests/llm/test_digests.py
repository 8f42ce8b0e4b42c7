import random
import re

import pytest

from reelscore.llm.digests import (
    MAX_DIFFERENCE,
    digest_difference,
    digest_likeness,
    fingerprint_documents,
)
from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support import make_df


def decode_quartiles(digest: str) -> list[int]:
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[3:]
        for shift in (6, 4, 2, 0)
    ]


def reference_digest_distance(left: str, right: str) -> int:
    header_diffs = [
        min(abs(a - b), 12)
        for a, b in zip(bytes.fromhex(left)[:3], bytes.fromhex(right))
    ]
    body_distance = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_quartiles(left), decode_quartiles(right))
    )
    return min(
        8 * header_diffs[0] + 2 * (header_diffs[1] + header_diffs[2]) + body_distance,
        512,
    )


def compute_digests(spark, texts) -> list[str]:
    return [
        digest
        for _, digest in sorted(
            collect_by_doc_id(
                fingerprint_documents(documents(spark, texts)), "fingerprint"
            ).items()
        )
    ]


def evaluate_pairs(spark, metric, pairs) -> list:
    return [
        row[0]
        for row in make_df(spark, "a string, b string", pairs)
        .select(metric("a", "b"))
        .collect()
    ]


def test_distance_matches_reference_implementation(spark):
    rng = random.Random(0)
    base_digest = rng.randbytes(67)
    pairs = [
        (
            base_digest.hex(),
            (rng.randbytes(num_changed) + base_digest[num_changed:]).hex(),
        )
        for num_changed in range(68)
    ]
    assert evaluate_pairs(spark, digest_difference, pairs) == [
        reference_digest_distance(*pair) for pair in pairs
    ]


def test_similarity_ranges_from_zero_to_one(spark):
    low, high = "00" * 67, "ff" * 67
    assert reference_digest_distance(low, high) == MAX_DIFFERENCE
    assert evaluate_pairs(
        spark, digest_likeness, [(low, high), (high, high), (low, None)]
    ) == [0.0, 1.0, None]


def test_buckets_are_evenly_distributed_across_quartiles(spark):
    codes = decode_quartiles(*compute_digests(spark, [generate_text(0, 5000)]))
    assert [codes.count(code) for code in range(4)] == pytest.approx([64] * 4, abs=3)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 600)
    replacement = generate_text(2, 600)
    digests = compute_digests(
        spark,
        [replacement[:offset] + text[offset:] for offset in (0, 50, 500, 1500, 3500)],
    )
    similarities = evaluate_pairs(
        spark, digest_likeness, [(digests[0], digest) for digest in digests]
    )
    assert similarities[0] == 1 and similarities == sorted(
        set(similarities), reverse=True
    )


def test_suffix_of_long_text_affects_digest(spark):
    prefix = generate_text(3, 50_000)
    assert (
        len(
            set(
                compute_digests(
                    spark,
                    [prefix + generate_text(4, 5000), prefix + generate_text(5, 5000)],
                )
            )
        )
        == 2
    )


def test_fingerprints_all_edge_case_rows(odd_docs, no_docs):
    fingerprinted_df = fingerprint_documents(odd_docs)
    digests = collect_by_doc_id(fingerprinted_df, "fingerprint")
    assert (
        fingerprinted_df.columns == odd_docs.columns
        and fingerprinted_df.count() == odd_docs.count()
    )
    assert all(re.fullmatch("[0-9a-f]{134}", digest) for digest in digests.values())
    assert digests[1] == digests[2] != digests[3] and digests[4] == digests[None]
    assert fingerprint_documents(no_docs).isEmpty()
