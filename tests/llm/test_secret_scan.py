"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import random
import re
import string
from hashlib import sha256

import pytest

from reelscore.llm.corpus import read_documents
from reelscore.llm.queries import secret_findings
from reelscore.llm.secret_samples import generate_labelled_strings
from reelscore.llm.secret_scan import fit_randomness_model, scan_secrets
from tests.llm.support import collect_by_doc_id, documents, uses_python_udf
from tests.support import make_df, read_records

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagNameNS MAXIMUM_RETRY_ATTEMPTS internationalization
    usr/share/documentation/examples quarterly-revenue-2024-final Donaudampfschifffahrtsgesellschaft
    calculate_shipping_costs 4000123412341234 XMLHttpRequestUpload ----------------------------
""".split()


def plain_spans(text: str) -> list[tuple]:
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    return sorted(
        (
            (kind, *m.span())
            for kind, matches in matches_by_kind.items()
            for m in matches
        ),
        key=lambda span: span[1],
    )


def collect_secret_spans(spark, model, texts, random_ones: bool) -> list[list[tuple]]:
    spans_by_doc = collect_by_doc_id(
        scan_secrets(documents(spark, texts), model), "secrets"
    )
    return [
        [
            span[:3]
            for span in spans_by_doc[doc_id]
            if (span.kind == "random") == random_ones
        ]
        for doc_id in sorted(spans_by_doc)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_randomness_model(
        generate_labelled_strings(read_documents(spark, corpus_dir))
    )


def test_pattern_spans_match_regex_reference(spark, model):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABC123",
        "0123abcd" * 2,
        "😀",
        "é",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)] + [
        "token=token: abcdefghij",
        "a" * 32 + "pikey=12345678",
    ]
    assert collect_secret_spans(spark, model, texts, random_ones=False) == list(
        map(plain_spans, texts)
    )


def test_reports_offset_of_assigned_value(spark, model):
    spans_by_doc = collect_by_doc_id(
        scan_secrets(documents(spark, ['é token = "abcdefgh"']), model), "secrets"
    )
    assert spans_by_doc == {0: [("assign", 2, 19, 11)]}


def test_detects_all_secrets_in_text_with_many_matches(spark, model):
    text = "😀 secret=abcdefgh " * 20_000
    assert collect_secret_spans(spark, model, [text], random_ones=False) == [
        plain_spans(text)
    ]


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits, "0123456789ABCDEF", string.ascii_letters],
)
def test_detects_random_tokens_without_known_pattern(spark, model, alphabet):
    rng = random.Random(1)
    spans = collect_secret_spans(
        spark,
        model,
        [f"é {''.join(rng.choices(alphabet, k=30))}." for _ in range(200)],
        random_ones=True,
    )
    assert spans.count([("random", 2, 32)]) >= 190


def test_does_not_flag_ordinary_identifiers(spark, model):
    assert [
        name
        for name, spans in zip(
            IDENTIFIERS,
            collect_secret_spans(spark, model, IDENTIFIERS, random_ones=True),
        )
        if spans
    ] == []


def test_randomness_model_follows_training_labels(spark):
    samples = [
        ("abcdefghij" * 4, True),
        ("klmnopqrst" * 4, False),
        (None, True),
        ("klmnopqrst" * 99, None),
    ]
    model = fit_randomness_model(
        make_df(spark, "string string, is_random boolean", samples)
    )
    assert collect_secret_spans(
        spark, model, ["abcdefghij" * 2, "klmnopqrst" * 2], random_ones=True
    ) == [[("random", 0, 20)], []]


def test_edge_case_rows_have_no_secrets(odd_docs):
    scanned_df = scan_secrets(
        odd_docs, fit_randomness_model(generate_labelled_strings(odd_docs))
    )
    assert (
        scanned_df.columns == odd_docs.columns
        and scanned_df.filter("size(secrets) = 0").count() == odd_docs.count()
    )


def test_empty_training_set_detects_only_pattern_matches(spark, no_docs):
    model = fit_randomness_model(generate_labelled_strings(no_docs))
    assert scan_secrets(no_docs, model).isEmpty()
    assert collect_by_doc_id(
        scan_secrets(documents(spark, ["AKIAQ7X2M9K4T1Z8"]), model), "secrets"
    ) == {0: [("access", 0, 16, 0)]}


def test_scans_sample_corpus_without_python_udfs(spark, corpus_dir):
    expected = {}
    for row in read_records(corpus_dir, "documents"):
        spans = plain_spans(row["text"])
        digest = sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected[row["doc_id"]] = (
            *(
                [span[0] for span in spans].count(kind)
                for kind in ("assign", "access", "hex")
            ),
            digest,
        )
    findings_df = secret_findings(spark, corpus_dir)
    assert collect_by_doc_id(
        findings_df, "n_assign", "n_access", "n_hex", "base_sha256"
    ) == expected and not uses_python_udf(findings_df)
