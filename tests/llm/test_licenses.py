import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

from reelscore.llm.license_templates import LICENSE_PASSAGES, ALL_RIGHTS_RESERVED
from reelscore.llm.licenses import scan_licenses
from tests.llm.support import generate_text, uses_python_udf
from tests.support import make_df

FILES_SCHEMA = "path string, text string"


def wrap_with_prefix(passage: str, prefix: str = "") -> str:
    return textwrap.indent(textwrap.fill(" ".join(passage.split()), 70), prefix)


# Synthetic repository: maps each path to its text and its expected license, license_origin and license_path.
FILE_TREE_CASES = {
    "LICENSE": (
        f"Copyright 2020 Someone. All rights reserved.\n\n{wrap_with_prefix(LICENSE_PASSAGES['MIT'])}",
        "MIT",
        "license_file",
        "LICENSE",
    ),
    "main.py": ("print(1)", "MIT", "inherited", "LICENSE"),
    "a/b/c/deep.py": (None, "MIT", "inherited", "LICENSE"),
    "a/own.py": (
        f"{wrap_with_prefix(LICENSE_PASSAGES['GPL-2.0'], '# ')}\n{generate_text(0, 300)}",
        "GPL-2.0",
        "header",
        "a/own.py",
    ),
    "lib/COPYING.txt": (
        wrap_with_prefix(LICENSE_PASSAGES["BSD-3-Clause"]).replace(". ", ".\n\n"),
        "BSD-3-Clause",
        "license_file",
        "lib/COPYING.txt",
    ),
    "lib/x/y.c": ("", "BSD-3-Clause", "inherited", "lib/COPYING.txt"),
    "lib/x/LICENSE": ("Ask us.", "BSD-3-Clause", "inherited", "lib/COPYING.txt"),
    "library/z.c": (
        "The MIT campus needs a driving license.",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    "late.txt": (
        f"{generate_text(1, 50_000)}. Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "late.txt",
    ),
    "a/license_tool.py": (
        "# Released under the ISC License.",
        "ISC",
        "header",
        "a/license_tool.py",
    ),
    "tag.rs": (
        "// SPDX-License-Identifier: Apache-2.0\nfn main() {}",
        "Apache-2.0",
        "header",
        "tag.rs",
    ),
    "closed.txt": ("ALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED, "header", "closed.txt"),
    None: (generate_text(2, 20), None, None, None),
}


def reference_best_match(
    texts: list[str], templates: list[tuple[str, str]], text: str
) -> tuple[float, str]:
    doc_frequencies = Counter(term for doc in texts for term in set(doc.split()))

    def normalized_tfidf(passage: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(texts)) / (1 + doc_frequencies[term])))
            for term, count in Counter(passage.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    return min(
        (
            -round(
                sum(
                    weight * normalized_tfidf(template).get(term, 0)
                    for term, weight in normalized_tfidf(passage).items()
                ),
                9,
            ),
            name,
        )
        for passage in [text, *text.split("\n")]
        for name, template in templates
    )


def test_files_declare_license_or_inherit_from_nearest_directory(spark):
    result_df = scan_licenses(
        make_df(
            spark,
            FILES_SCHEMA,
            [(path, text) for path, (text, *_) in FILE_TREE_CASES.items()],
        )
    )
    actual = {
        row.path: (row.license, row.license_origin, row.license_path)
        for row in result_df.collect()
    }
    assert actual == {
        path: tuple(expected) for path, (_, *expected) in FILE_TREE_CASES.items()
    } and not uses_python_udf(result_df)


def test_matches_brute_force_cosine_similarity(spark, cluster_like):
    rng = random.Random(0)

    def random_line() -> str:
        return " ".join(
            rng.choices("abcdefghijklmn", [1 / rank for rank in range(1, 15)], k=5)
        )

    templates = [(f"T{i}", random_line()) for i in range(6)]
    texts = [f"{random_line()}\n{random_line()}" for _ in range(150)]
    result_df = scan_licenses(
        make_df(spark, FILES_SCHEMA, [(str(i), text) for i, text in enumerate(texts)]),
        templates,
        0.7,
    )
    best_matches = {
        str(i): reference_best_match(texts, templates, text)
        for i, text in enumerate(texts)
    }
    expected = {
        path: (name, pytest.approx(-neg_cosine))
        for path, (neg_cosine, name) in best_matches.items()
        if -neg_cosine >= 0.7
    }
    assert 20 < len(expected) < 130
    assert {
        row.path: (row.license, row.similarity) for row in result_df.dropna().collect()
    } == expected


def test_edge_case_rows_inherit_license_with_ties_broken_by_lowest_id(spark, odd_docs):
    notices_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            (f"web/LICENSE-{name}", f"Released under the {name} License.")
            for name in ("MIT", "ISC")
        ],
    )
    files_df = odd_docs.withColumn("path", concat("source", lit("//"), "doc_id"))
    aligned_columns = (
        col(name) if name in notices_df.columns else lit(None)
        for name in files_df.columns
    )
    result_df = scan_licenses(files_df.union(notices_df.select(*aligned_columns)))
    assert Counter(
        row.license for row in result_df.filter("_file = 'mine'").collect()
    ) == {"ISC": 4, None: 7}


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).isEmpty()


def test_detects_all_sample_corpus_notices_without_false_positives(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = scan_licenses(
        docs_df.selectExpr("string(doc_id) AS path", "text", "text AS copy")
    )
    for row in result_df.collect():
        assert (row.license is not None) == bool(
            re.search("(?i)licensed? |license[.]|rights reserved", row.copy)
        )
