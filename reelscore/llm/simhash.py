"""Near-duplicate detection by SimHash (Charikar, STOC 2002): similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from reelscore.functions.columns import ColumnLike, unique_temp_column_names
from reelscore.llm.columns import map_texts
from reelscore.llm.hamming import BITS, find_hamming_pairs
from reelscore.llm.hashing import iter_word_chunks
from reelscore.operators.graph.components import connected_components
from reelscore.operators.joins import lookup_join
from reelscore.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def simhash(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit fingerprint as a bigint. A bit is set if it is set in the XXH64 of over half the word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is treated as one shingle. A text that is null or has no words has fingerprint zero.
    """
    return map_texts(
        lambda texts: (
            _compute_simhash(text_bytes, shingle_words) for text_bytes in texts
        ),
        text,
        "bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts are
    grouped like any other, and duplicate rows are preserved. Rows with a null id are also grouped; a component with
    only null ids has a null ``component_id``. No other columns are read or returned.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    grouped = lookup_join(
        fingerprints,
        _group_representatives(fingerprints, max_distance),
        "fingerprint",
        salt_by="document",
    )
    return grouped.select(
        col("document.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group of ``near_duplicate_groups``, leaving its columns unchanged.

    Keeps the row with the smallest id, nulls last. Ties are broken by a hash of the text, then of the whole row.
    """
    doc_key_col, rank_col = unique_temp_column_names(docs, "document", "place")
    representatives = _group_representatives(
        _compute_fingerprints(docs, shingle_words, id_col, text_col), max_distance
    )
    representatives = representatives.select(
        col("leader").alias(doc_key_col)
    ).distinct()

    row_hash = xxhash64(struct("*").dropFields(text_col).cast("string"))
    # Matching the join key's type exactly lets the join reuse the window's partitioning, so texts are shuffled only once.
    doc_key = _document_key(id_col, text_col).cast(
        representatives.schema[doc_key_col].dataType
    )
    keyed = docs.withColumns({doc_key_col: doc_key, rank_col: row_hash})
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(doc_key_col).orderBy(rank_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(representatives, doc_key_col)
        .drop(doc_key_col, rank_col)
    )


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a sortable key that identifies a document even when ids are null or duplicated."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("content"),
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    doc_key = _document_key(id_col, text_col)
    fingerprint = simhash(text_col, shingle_words)
    return stage(
        docs.select(doc_key.alias("document"), fingerprint.alias("fingerprint"))
    )


def _group_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to its group's representative (``leader``). Fingerprints are deduplicated before pairing."""
    deduplicated = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    components = connected_components(
        find_hamming_pairs(deduplicated, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    representatives = (
        components.join(deduplicated, "fingerprint")
        .groupBy("component")
        .agg(F.min("document").alias("leader"))
    )
    assignments = lookup_join(
        components, representatives, "component", salt_by="fingerprint"
    )
    return deduplicated.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "document").alias("leader")
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    overlap: list[bytes] = []
    too_short = True
    for chunk in iter_word_chunks(text.lower()):
        words = overlap + chunk
        too_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if too_short and overlap:
        yield [b" ".join(overlap)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
