"""Benchmark decontamination: detect documents that contain an exact or near-exact copy of an evaluation item."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from reelscore.functions.columns import unique_temp_column_names
from reelscore.llm.columns import map_texts, to_utf8
from reelscore.llm.hashing import CHUNK_SIZE, word_hashes
from reelscore.llm.long_items import ItemIndex
from reelscore.llm.shuffling import add_shuffled_offsets
from reelscore.operators.joins import broadcast_if_small, lookup_join
from reelscore.scratch import stage

_MATCHES_SCHEMA = "array<struct<item_id: {}, start: int, end: int, distance: int>>"
_ASCII_WORD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Punctuation and whitespace from the Latin-1, General Punctuation, CJK and full-width Unicode blocks.
_PUNCTUATION = re.compile(
    r"[\x80-\xbf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]"
)


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and the size of the benchmark block held in memory at a time.

    Items shorter than ``min_words`` words are skipped because they appear in clean documents by chance.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    min_words: int = 5
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.target_recall < 1
            and self.min_words > 0
        ):
            raise ValueError(
                "need 0 <= max_edit_share < 0.5, 0 < target_recall < 1 and min_words > 0"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array with the best match for each item found in the document.

    A match holds the ``item_id``, the ``start`` and ``end`` word offsets, and the exact word-level edit ``distance``.
    The best match has the lowest distance, with ties broken by earliest position. Case and punctuation are ignored,
    and neither documents nor items are truncated.

    Null and empty documents are never flagged, and an empty benchmark flags nothing. Null items are ignored, duplicate
    items count once, and items without an id are reported with a null id. All rows are preserved, and existing columns
    with the output names are overwritten. The documents are scanned once per block of items.
    """
    df, matches_col = _with_matches(
        docs, benchmark.select(item_id_col, to_utf8(item_text_col)), settings, text_col
    )
    return df.withColumns(
        {"contaminated": size(matches_col) > 0, "matches": sort_array(matches_col)}
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that ``find_contamination`` would flag, leaving the schema unchanged."""
    df, matches_col = _with_matches(
        docs, benchmark.select(item_id_col, to_utf8(item_text_col)), settings, text_col
    )
    return df.filter(size(matches_col) == 0).drop(matches_col)


def plain_words(text: bytes) -> np.ndarray:
    """Lowercase the text, tokenize it on whitespace and punctuation, and return one hash per word."""
    if text.isascii():
        return word_hashes(text.lower().translate(_ASCII_WORD_TABLE))
    return word_hashes(
        _PUNCTUATION.sub(" ", text.decode(errors="replace").lower())
        .encode()
        .translate(_ASCII_WORD_TABLE)
    )


def _with_matches(
    docs: DataFrame, items: DataFrame, settings: MatchSettings, text_col: str
) -> tuple[DataFrame, str]:
    """Add a temporary column of matches and return the DataFrame along with that column's name."""
    matches_col, hash_col = unique_temp_column_names(docs, "matches", "content")
    items = items.toDF("id", "text").filter(length("text") > 0)

    def match_block(block: DataFrame) -> Column:
        matcher = _Matcher(
            {(row.id, bytes(row.text)) for row in block.collect()}, settings
        )
        return map_texts(
            matcher.match, text_col, _MATCHES_SCHEMA.format(items.dtypes[0][1])
        )

    *earlier_blocks, last_block = _split_into_blocks(items, settings.block_bytes)
    if not earlier_blocks:
        return docs.withColumn(matches_col, match_block(last_block)), matches_col

    # A task holds one block's index at a time, so each earlier block runs as a separate pass that stages only its hits.
    keyed_df = docs.withColumn(hash_col, sha2(to_utf8(text_col), 256))
    hit_dfs = (
        keyed_df.select(hash_col, explode(match_block(block)).alias(matches_col))
        for block in earlier_blocks
    )
    hits_df = (
        reduce(DataFrame.union, map(stage, hit_dfs))
        .groupBy(hash_col)
        .agg(collect_set(matches_col).alias(matches_col))
    )
    joined_df = lookup_join(
        keyed_df, broadcast_if_small(hits_df), hash_col, "left"
    ).drop(hash_col)
    return (
        joined_df.withColumn(
            matches_col, concat(coalesce(matches_col, array()), match_block(last_block))
        ),
        matches_col,
    )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into blocks of about ``block_bytes``. A block exceeds that size by less than one item."""
    if (items.agg(F.sum(length("text"))).first()[0] or 0) <= block_bytes:
        return [items]
    distinct_df = items.distinct().withColumn("group", lit(0))
    offsets_df = add_shuffled_offsets(
        distinct_df, "group", ["id", "text"], length("text"), "at", seed=0
    )
    blocks_df = stage(
        offsets_df.selectExpr("id", "text", f"at DIV {block_bytes} AS block"), "block"
    )
    return [
        blocks_df.filter(col("block") == i)
        for i in range(blocks_df.agg(F.max("block")).first()[0] + 1)
    ]


class _Matcher:
    """Indexes one block of benchmark items and matches a stream of texts against it."""

    def __init__(self, items: Iterable[tuple[object, bytes]], settings: MatchSettings):
        eligible = [
            (item_id, words)
            for item_id, text in items
            if len(words := plain_words(text)) >= settings.min_words
        ]
        self._ids = [item_id for item_id, _ in eligible]
        item_words = [words for _, words in eligible]
        self._index = ItemIndex(
            item_words, settings.max_edit_share, settings.target_recall, settings.seed
        )

    def match(self, texts: Iterator[bytes]) -> Iterator[list[tuple]]:
        batch, word_count = [], 0
        for words in map(plain_words, texts):
            batch.append(words)
            word_count += len(words)
            if word_count >= CHUNK_SIZE:
                yield from self._match_together(batch)
                batch, word_count = [], 0
        if batch:
            yield from self._match_together(batch)

    def _match_together(self, texts: list[np.ndarray]) -> list[list[tuple]]:
        text_offsets = np.cumsum([0, *map(len, texts)])
        hits = self._index.search(np.concatenate(texts), text_offsets[1:])
        best_matches: list[dict] = [{} for _ in texts]
        hits = hits[np.lexsort((hits[:, 1], hits[:, 3]))]
        text_indices = np.searchsorted(text_offsets, hits[:, 1], "right") - 1
        for (item_idx, start, end, distance), text_idx in zip(
            hits.tolist(), text_indices
        ):
            offset = int(text_offsets[text_idx])
            best_matches[text_idx].setdefault(
                item_idx, (self._ids[item_idx], start - offset, end - offset, distance)
            )
        return [list(matches.values()) for matches in best_matches]
