"""Quartile bucket digests: locality-sensitive fingerprints whose distance reflects how much two texts differ.

Based on TLSH (Oliver, Cheng and Chen, CTC 2013), with a custom hash function and layout. Byte trigrams from a sliding
window are counted in hash buckets, and each bucket is quantized to the quartile of its count. A digest is 134 hex
digits: one byte for the log of the text length, one byte each for the ratios of the first and second quartiles to the
third, and two bits per bucket.
"""

from itertools import combinations
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    least,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from reelscore.functions.columns import ColumnLike
from reelscore.llm.columns import let, map_texts
from reelscore.llm.hashing import CHUNK_SIZE, mix64

BUCKETS = 256
WINDOW = 5
HEADER_BYTES = 3
LENGTH_STEP = 1.25
RATIO_STEPS = 16

# Distance weights. Length codes and ratios are charged per step of difference, each capped at MAX_STEPS. OPPOSITE_COST
# is added to the three steps charged for a bucket in the lowest quartile of one text and the highest of the other.
LENGTH_COST = 8
RATIO_COST = 2
MAX_STEPS = 12
OPPOSITE_COST = 3
# Approximate distance between unrelated texts. Larger values carry no extra information.
MAX_DIFFERENCE = 2 * BUCKETS

# A trigram is the last byte of the window plus two of the others. Each combination has its own odd multiplier.
_TRIGRAM_OFFSETS = list(combinations(range(WINDOW - 1), 2))
_MULTIPLIERS = mix64(np.arange(len(_TRIGRAM_OFFSETS))).astype(np.uint32) | 1
_HEX_DIGITS_PER_WORD = 8
_LOW_BITS_MASK = 0x55555555


def quartile_digest(text: ColumnLike) -> Column:
    """Compute a deterministic digest of the full text, regardless of length. Null is treated as an empty string."""
    return map_texts(lambda texts: map(_compute_digest, texts), text, "string")


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add each row's ``quartile_digest`` as ``output_col``, overwriting it if present. Does not trigger a shuffle."""
    return docs.withColumn(output_col, quartile_digest(text_col))


def digest_difference(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DIFFERENCE``, or null if either is null."""

    def parse_hex(digest: ColumnLike, offset: Column | int, digits: int) -> Column:
        return conv(substring(digest, offset + 1, digits), 16, 10).cast("bigint")

    def header_distance(byte_idx: int) -> Column:
        return least(
            F.abs(parse_hex(left, 2 * byte_idx, 2) - parse_hex(right, 2 * byte_idx, 2)),
            lit(MAX_STEPS),
        )

    def parse_body(digest: ColumnLike) -> Column:
        offsets = sequence(lit(0), lit(BUCKETS // 2 - 1), lit(_HEX_DIGITS_PER_WORD))
        return transform(
            offsets,
            lambda offset: parse_hex(
                digest, offset + 2 * HEADER_BYTES, _HEX_DIGITS_PER_WORD
            ),
        )

    def clamp(total: Column) -> Column:
        return when(total > MAX_DIFFERENCE, MAX_DIFFERENCE).otherwise(total)

    header_cost = LENGTH_COST * header_distance(0) + RATIO_COST * (
        header_distance(1) + header_distance(2)
    )
    body_costs = zip_with(parse_body(left), parse_body(right), _quartile_distance)
    return aggregate(body_costs, header_cost, lambda acc, cost: acc + cost, clamp)


def digest_likeness(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical).

    Long texts in the same language score fairly high because their trigram distributions are similar.
    """
    return 1 - digest_difference(left, right) / MAX_DIFFERENCE


def _quartile_distance(left: Column, right: Column) -> Column:
    """Sum the distance over 16 packed buckets. Two codes differ by the number of quartile boundaries between them."""

    def boundary_masks(word: Column) -> list[Column]:
        high = shiftright(word, 1).bitwiseAND(_LOW_BITS_MASK)
        low = word.bitwiseAND(_LOW_BITS_MASK)
        return [high.bitwiseOR(low), high, high.bitwiseAND(low)]

    def compute_cost(crossings: Column) -> Column:
        steps = (
            bit_count(crossings[0]) + bit_count(crossings[1]) + bit_count(crossings[2])
        )
        return steps + OPPOSITE_COST * bit_count(crossings[0].bitwiseAND(crossings[2]))

    return let(
        array(
            *(
                a.bitwiseXOR(b)
                for a, b in zip(boundary_masks(left), boundary_masks(right))
            )
        ),
        compute_cost,
    )


def _compute_digest(text: bytes) -> str:
    counts = np.zeros(BUCKETS, np.int64)
    padded = np.frombuffer(bytes(WINDOW - 1) + text, np.uint8)
    for start in range(0, len(text), CHUNK_SIZE):
        chunk = padded[start : start + CHUNK_SIZE + WINDOW - 1].astype(np.uint32)
        num_windows = len(chunk) - WINDOW + 1
        high = chunk << 16
        middle = chunk << 8
        low = chunk[WINDOW - 1 :]
        for (first, second), multiplier in zip(_TRIGRAM_OFFSETS, _MULTIPLIERS):
            hashes = (
                high[first : first + num_windows]
                | middle[second : second + num_windows]
                | low
            ) * multiplier
            counts += np.bincount(
                ((hashes ^ (hashes >> 15)) * multiplier) >> 24, minlength=BUCKETS
            )

    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    ratios = RATIO_STEPS * quartiles[:2] // max(quartiles[2], 1)
    return bytes(
        [int(log(len(text) + 1, LENGTH_STEP)), *ratios.tolist(), *codes.tolist()]
    ).hex()
