"""Synthetic texts and tables for testing the corpus operators."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Output and temporary column names used by the operators.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "lang_pred",
        "fingerprint",
        "component_id",
        "secrets",
        "shard",
        "slot",
        "size",
        "taken",
    ),
    *(
        "license",
        "matches",
        "n_words",
        "count",
        "key",
        "term",
        "doc",
        "weight",
        "target",
        "dotted.name",
    ),
    *(
        "_rank",
        "_cell",
        "_document",
        "_place",
        "_guess",
        "_matches",
        "_file",
        "_plan",
        "_key_hash",
        "_salt",
        "_parts",
    ),
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark, texts, num_partitions: int = 3):
    """Build a DataFrame from (id, text) pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n\x0b\x0c\r ", "en", None),
        (4, generate_text(4, 60), "en", "books"),
        (4, generate_text(4, 60), "en", "books"),
        (5, generate_text(5, 40), "en", "books"),
        (5, generate_text(4, 30), "de", "web"),
        (None, generate_text(4, 60), None, None),
        (-6, "Ünï cödé 😀 İstanbul 漢字\x1c\x85 x", "de", "wiki"),
        (2**62, generate_text(7, 60_000), "en", "wiki"),
        (8, "z" * 300_000, "en", "web"),
    ]


def with_conflicting_columns(df):
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df, *columns: str) -> dict:
    """Collect a dict mapping ``doc_id`` to the column's value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
