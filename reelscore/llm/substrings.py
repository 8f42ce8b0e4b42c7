"""Exact substring deduplication: keep only the first occurrence in the corpus of each repeated word sequence."""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnotnull,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegralType

from reelscore.functions.columns import unique_temp_column_names
from reelscore.llm.anchors import find_repeat_candidates
from reelscore.llm.columns import to_utf8
from reelscore.llm.de_bruijn import find_repeated_paths
from reelscore.llm.edge_shuffle import ShuffleSettings
from reelscore.operators.joins import lookup_join
from reelscore.operators.ordered import add_row_number
from reelscore.scratch import stage
from reelscore.session import eager_shuffle_cleanup

WINDOW_WORDS = 20
DIGEST_BYTES = 16

_WHITESPACE_TO_SPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_DIGEST_SCHEMA = "doc bigint, span bigint, digest binary"
_RESULT_SCHEMA = "struct<n_words: bigint, n_removed: bigint, kept_text: string, removed: array<struct<start: int, end: int>>>"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    routing: ShuffleSettings = ShuffleSettings(),
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the input.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller integer id, or a smaller offset
    in the same document. All rows are preserved, and these columns are added or replaced: ``n_words``,
    ``n_removed``, ``kept_text`` (joined by single spaces) and ``removed`` (word ranges, end exclusive).

    A null text has no words. Rows with a null id are excluded from matching. Duplicate rows count as one document,
    and different texts with the same id are ordered by their hash.
    """
    if window < 1 or not isinstance(docs.schema[id_col].dataType, IntegralType):
        raise ValueError("the window must be positive and the ids integers")
    doc_col, spans_col, result_col = unique_temp_column_names(
        docs, "document", "spans", "outcome"
    )
    numbered = _add_document_number(docs, id_col, text_col, doc_col)
    texts = numbered.select(
        col(doc_col).alias("doc"), to_utf8(text_col).alias("text")
    ).dropna(subset="doc")
    with eager_shuffle_cleanup(docs.sparkSession):
        candidates = stage(find_repeat_candidates(texts, window, routing))
        duplicate_spans = _stage_spans(
            _find_duplicate_spans(
                candidates, find_repeated_paths(candidates, window, routing)
            )
        )
    with_spans = lookup_join(
        numbered, duplicate_spans.toDF(doc_col, spans_col), doc_col, "left"
    )

    result_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), doc_spans.values)
                for text, doc_spans in zip(texts, spans)
            ],
            arrow_type,
        )

    result = with_spans.withColumn(
        result_col,
        arrow_udf(remove_spans_batch, result_type)(to_utf8(text_col), spans_col),
    )
    return result.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(doc_col, spans_col, result_col)


def _add_document_number(
    docs: DataFrame, id_col: str, text_col: str, output_col: str
) -> DataFrame:
    """Add a bigint surrogate key that orders documents and identifies a single text. Reuses the ids if they are unique."""
    if (
        docs.select(col(id_col).alias("id"))
        .dropna()
        .groupBy("id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return docs.withColumn(output_col, col(id_col).cast("bigint"))
    (doc_key_col,) = unique_temp_column_names(docs, "version")
    doc_key = struct(
        col(id_col).alias("id"), xxhash64(to_utf8(text_col)).alias("content")
    )
    keyed = docs.withColumn(doc_key_col, doc_key)
    doc_numbers = add_row_number(
        keyed.where(isnotnull(id_col)).select(doc_key_col).distinct(),
        [doc_key_col],
        output_col,
    )
    return stage(lookup_join(keyed, doc_numbers, doc_key_col, "left").drop(doc_key_col))


def _find_duplicate_spans(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Return, per document, the spans that duplicate an earlier occurrence.

    Each path is verified against the source text at its offsets: spans are duplicates only if their SHA-256 digests
    match. A document's spans are collected into one row, but their count is less than twice its word count.
    Each span is packed into a bigint, with the start in the high 32 bits and the length in the low 32 bits.
    """
    packed_span = shiftleft(col("start").cast("bigint"), 32) + col("words")
    spans_by_doc = _stage_spans(
        paths.groupBy("doc").agg(
            array_distinct(collect_list(packed_span)).alias("spans")
        )
    )
    texts_with_spans = lookup_join(texts, spans_by_doc, "doc").select(
        "doc", "text", "spans"
    )
    digests = texts_with_spans.mapInArrow(_digest_spans, _DIGEST_SCHEMA)

    first_occurrences = (
        digests.groupBy("digest")
        .agg(F.min(struct("doc", "span")).alias("first"))
        .select("first.*")
    )
    retained_spans = first_occurrences.groupBy("doc").agg(
        collect_list("span").alias("kept")
    )
    duplicate_spans = coalesce(array_except("spans", "kept"), "spans")
    return spans_by_doc.join(retained_spans, "doc", "left").select(
        "doc", duplicate_spans.alias("spans")
    )


def _stage_spans(spans: DataFrame) -> DataFrame:
    """Stage spans with a sort-merge join hint. They are much smaller on disk than in memory, so broadcasting is unsafe."""
    return stage(spans).hint("merge")


def _normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Return the text with one space after each word, and the word start offsets followed by the end offset."""
    chars = np.frombuffer(
        b" %b " % text.translate(_WHITESPACE_TO_SPACE_TABLE), np.uint8
    )
    is_word_char = chars != ord(" ")
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    keep_mask[0] = True
    normalized = chars[keep_mask]
    return normalized[1:].tobytes(), (normalized == ord(" ")).nonzero()[0]


def _unpack_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = spans.to_numpy()
    return packed >> 32, packed & 0xFFFFFFFF


def _digest_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for text, spans in zip(batch["text"], batch["spans"]):
            normalized, offsets = _normalize_whitespace(text.as_py())
            starts, lengths = _unpack_spans(spans.values)
            byte_ranges = zip(
                offsets[starts].tolist(), offsets[starts + lengths].tolist()
            )
            digests += [
                sha256(normalized[start:end]).digest()[:DIGEST_BYTES]
                for start, end in byte_ranges
            ]
        locations = {
            "doc": batch["doc"].take(batch["spans"].value_parent_indices()),
            "span": batch["spans"].flatten(),
        }
        yield pa.record_batch({**locations, "digest": pa.array(digests, pa.binary())})


def _remove_spans(
    text: bytes, spans: pa.Array | None
) -> tuple[int, int, str, list[tuple[int, int]]]:
    normalized, offsets = _normalize_whitespace(text)
    n_words = len(offsets) - 1
    if not spans:
        return n_words, 0, normalized[:-1].decode(errors="replace"), []

    starts, lengths = _unpack_spans(spans)
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=n_words + 1)
        for endpoints in (starts, starts + lengths)
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False))
    kept_text = b"".join(
        normalized[start:end]
        for start, end in offsets[[0, *boundaries, n_words]].reshape(-1, 2)
    )
    removed_ranges = list(map(tuple, boundaries.reshape(-1, 2).tolist()))
    return (
        n_words,
        int(is_removed.sum()),
        kept_text[:-1].decode(errors="replace"),
        removed_ranges,
    )
