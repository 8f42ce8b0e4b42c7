"""Approximate matching of arbitrarily long items using bounded-width windows.

Items longer than a window are split into chunks. If a passage is within a given edit ratio of an item, at least one
chunk matches within that ratio too. Chunk matches therefore identify candidate regions, which are then verified by
aligning the whole item against the text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import ceil

import numpy as np

from reelscore.llm.cgk import PassageIndex, allowed_edits

MAX_WINDOW_WORDS = 128
# Maximum number of per-word match masks cached during an alignment. Keeps memory linear in the item length.
MAX_CACHED_WORDS = 1024


class ItemIndex:
    """A ``PassageIndex`` wrapper that bounds the CGK walk length. Distances and positions refer to whole items."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        max_edit_ratio: float,
        target_recall: float,
        seed: int = 0,
        max_window: int = MAX_WINDOW_WORDS,
    ):
        self._items, self._max_window = items, max_window
        self._lengths = np.array([len(item) for item in items], np.int64)
        self._edits = allowed_edits(self._lengths, max_edit_ratio)

        chunks, chunk_locations = [], []
        for item_idx, item in enumerate(items):
            boundaries = np.linspace(
                0, len(item), ceil(len(item) / max_window) + 1, dtype=np.int64
            )
            chunks += np.split(item, boundaries[1:-1])
            chunk_locations += [(item_idx, offset) for offset in boundaries[:-1]]
        self._places = np.array(chunk_locations, np.int64).reshape(-1, 2)
        self._parts = PassageIndex(chunks, max_edit_ratio, target_recall, seed)

    def search(self, words: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Return (item, start, end, distance) matches in concatenated texts whose end offsets are ``text_ends``."""
        matches = self._parts.search(words, text_ends)
        matches[:, 0], offsets = self._places[matches[:, 0]].T
        is_partial = self._lengths[matches[:, 0]] > self._max_window

        candidate_starts = defaultdict(list)
        for (item_idx, start), offset in zip(
            matches[is_partial, :2].tolist(), offsets[is_partial].tolist()
        ):
            candidate_starts[
                item_idx, np.searchsorted(text_ends, start, "right")
            ].append(start - offset)
        aligned = []
        for (item_idx, text_idx), starts in candidate_starts.items():
            margin = self._edits[item_idx] + self._max_window
            low = max(min(starts) - margin, text_ends[text_idx - 1] if text_idx else 0)
            high = min(
                max(starts) + self._lengths[item_idx] + margin, text_ends[text_idx]
            )
            if passage := find_closest_passage(
                self._items[item_idx], words[low:high], self._edits[item_idx]
            ):
                start, end, distance = passage
                aligned.append((item_idx, low + start, low + end, distance))
        return np.vstack([matches[~is_partial], *aligned])


def find_closest_passage(
    item: np.ndarray, text: np.ndarray, max_edits: int
) -> tuple[int, int, int] | None:
    """Return the start, end and exact edit distance of the closest passage within ``max_edits``, or None.

    Ties are broken by earliest start, then shortest length.
    """
    if min(len(text), np.isin(item, text).sum()) < len(item) - max_edits:
        return None
    dist_by_start = np.fromiter(
        _iter_edit_distances(item[::-1], text[::-1], anchored=False), np.int64
    )[::-1]
    start = int(dist_by_start.argmin())
    distance = int(dist_by_start.min())
    if distance > max_edits:
        return None
    dist_by_end = list(
        _iter_edit_distances(
            item, text[start : start + len(item) + distance], anchored=True
        )
    )
    return start, start + dist_by_end.index(distance) + 1, distance


def _iter_edit_distances(
    item: np.ndarray, text: np.ndarray, anchored: bool
) -> Iterator[int]:
    """Yield the minimum edit distance between the item and a passage ending at each word of the text.

    If ``anchored``, passages must start at the first word.

    Uses Myers' bit-parallel algorithm (JACM 1999). Each column of the dynamic programming table is stored as bit
    vectors of its positive and negative vertical deltas (``vp``, ``vn``). ``hp`` and ``hn`` hold the horizontal
    deltas, and ``d0`` marks where the diagonal delta is zero.
    """

    @lru_cache(MAX_CACHED_WORDS)
    def match_mask(word: int) -> int:
        return int.from_bytes(
            np.packbits(item == word, bitorder="little").tobytes(), "little"
        )

    last_bit = len(item) - 1
    all_ones = (1 << len(item)) - 1
    vp, vn, distance = all_ones, 0, len(item)
    for word in text.tolist():
        match_or_vn = match_mask(word) | vn
        d0 = (((match_or_vn & vp) + vp) ^ vp | match_or_vn) & all_ones
        hp, hn = vn | (all_ones ^ (d0 | vp)), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        yield distance
        hp = (hp << 1 | anchored) & all_ones
        vp = (hn << 1) & all_ones | (all_ones ^ (d0 | hp))
        vn = hp & d0
