"""Approximate passage search under word-level edit distance, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk: each step emits the current word, and
a random bit derived from the step and the word decides whether to advance. After an edit, two such walks diverge and
then resynchronize, so a small edit distance gives a small Hamming distance. An LSH key hashes the symbols at a few
sampled steps. Any window that shares a key with an item is verified by computing the exact edit distance.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from reelscore.llm.hashing import HashPrefilter, mix64, window_hashes

SAMPLED_STEPS = 3
KEYS_PER_WALK = 8
WALKS_PER_BATCH = 4
# A walk averages two steps per word. Later steps would mostly sample the padding after the window.
STEPS_PER_WORD = 1.75
# Items up to this multiple of the window width are indexed by their prefix, so a few widths cover all items.
WIDTH_RATIO = 1.2
RECALL_TRIALS = 2000
PREFILTER_NGRAMS = (2, 3)
# Maximum number of cells in a walk or edit distance table at any one time.
MAX_TABLE_CELLS = 2_000_000


class _KeyTable(NamedTuple):
    """LSH table for one window ``width``: the sorted ``keys`` and, in ``owners``, the item index for each key."""

    width: int
    members: np.ndarray
    walks: int
    sieve: HashPrefilter
    keys: np.ndarray
    owners: np.ndarray


class PassageIndex:
    """Index of items (arrays of word hashes) that supports matching with up to ``max_edit_ratio`` edits per word.

    Exact matches are always found. A passage with the maximum number of edits, placed at random, is found with
    probability ``target_recall``: for each window width, walks are added until simulated passages reach that recall.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        max_edit_ratio: float,
        target_recall: float,
        seed: int = 0,
    ):
        self._seed = seed
        self._lengths = np.array([len(item) for item in items], np.int64)
        self._edits = allowed_edits(self._lengths, max_edit_ratio)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._words = np.concatenate([np.empty(0, np.uint64), *items])
        self._ngrams = {
            size: HashPrefilter(window_hashes(self._words, size))
            for size in PREFILTER_NGRAMS
        }

        self._tables = []
        width = 1
        while (unindexed_lengths := self._lengths[self._lengths >= width]).size:
            width = int(unindexed_lengths.min())
            item_ids = np.flatnonzero(
                (self._lengths >= width) & (self._lengths <= width * WIDTH_RATIO)
            )
            self._tables.append(self._table(width, item_ids, target_recall))
            width = int(width * WIDTH_RATIO) + 1

    def search(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return (item, start, end, distance) matches in concatenated texts whose end offsets are ``ends``."""
        cum_hits = {
            n: np.cumsum(prefilter.passes(window_hashes(words, n)))
            for n, prefilter in self._ngrams.items()
        }
        matches = [np.empty((0, 4), np.int64)]
        for width, item_ids, num_walks, prefilter, keys, key_item_ids in self._tables:
            for starts in _iter_chunks(
                self._screen(cum_hits, len(words), item_ids),
                MAX_TABLE_CELLS // (width * WALKS_PER_BATCH),
            ):
                remaining = ends[np.searchsorted(ends, starts, "right")] - starts
                candidates = []
                for first_walk in range(0, num_walks, WALKS_PER_BATCH):
                    probes = lsh_keys(
                        words, starts, remaining, width, first_walk, self._seed
                    )
                    rows, windows = np.nonzero(prefilter.passes(probes))
                    probe_idx, key_idx = _find_equal_pairs(keys, probes[rows, windows])
                    candidates.append(
                        np.unique(windows[probe_idx] << 32 | key_item_ids[key_idx])
                    )
                for pairs in _iter_chunks(
                    np.unique(np.concatenate(candidates)), MAX_TABLE_CELLS // width
                ):
                    matches.append(
                        self._verify(
                            words,
                            starts[pairs >> 32],
                            remaining[pairs >> 32],
                            pairs & 0xFFFFFFFF,
                        )
                    )
        return np.concatenate(matches)

    def _table(
        self, width: int, item_ids: np.ndarray, target_recall: float
    ) -> _KeyTable:
        longest = item_ids[self._lengths[item_ids].argmax()]
        num_walks = walks_for_recall(
            width,
            self._lengths[longest],
            self._edits[longest],
            target_recall,
            self._seed,
        )
        starts = self._starts[item_ids]
        lengths = self._lengths[item_ids]
        first_walks = range(0, num_walks, WALKS_PER_BATCH)
        keys = np.concatenate(
            [
                lsh_keys(self._words, starts, lengths, width, walk, self._seed)
                for walk in first_walks
            ]
        )
        order = np.argsort(keys, axis=None)
        keys = keys.ravel()[order]
        return _KeyTable(
            width,
            item_ids,
            num_walks,
            HashPrefilter(keys),
            keys,
            item_ids[order % len(item_ids)],
        )

    def _screen(
        self, cum_hits: dict[int, np.ndarray], n_words: int, item_ids: np.ndarray
    ) -> np.ndarray:
        """Prefilter start offsets by n-gram hit count. No match is lost, since one edit changes at most n n-grams."""
        is_candidate = np.ones(n_words, bool)
        lengths = self._lengths[item_ids]
        edits = self._edits[item_ids]
        for n, counts in cum_hits.items():
            span = lengths.max() - n + 1
            totals = np.concatenate(
                [[0], counts, np.full(span + n, counts[-1] if len(counts) else 0)]
            )
            is_candidate &= (
                totals[span : span + n_words] - totals[:n_words]
                >= (lengths - n + 1 - n * edits).min()
            )
        return np.flatnonzero(is_candidate)

    def _verify(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Keep candidates whose item is within the allowed edit distance of a passage beginning at their start offset.

        Computes banded edit distance row by row, vectorized across candidates. The allowed edits set the band width.
        """
        lengths = self._lengths[items]
        band = int(self._edits[items].max())
        shifts = np.arange(-band, band + 1)[:, None]
        invalid_cost = 2 * band + 1
        row = np.where(shifts >= 0, shifts, invalid_cost).repeat(len(items), axis=1)
        last_row = row.copy()
        for i in range(lengths.max()):
            item_words = self._words.take(self._starts[items] + i, mode="clip")
            prev_row = row
            row = row + (words.take(starts + i + shifts, mode="clip") != item_words)
            np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
            row = np.minimum.accumulate(row - shifts, axis=0) + shifts
            last_row[:, lengths == i + 1] = row[:, lengths == i + 1]
        last_row[lengths + shifts > remaining] = invalid_cost
        matches = np.column_stack(
            [
                items,
                starts,
                starts + lengths + last_row.argmin(axis=0) - band,
                last_row.min(axis=0),
            ]
        )
        return matches[matches[:, 3] <= self._edits[items]]


def allowed_edits(lengths: np.ndarray, max_edit_ratio: float) -> np.ndarray:
    """Return the maximum edit distance allowed for each item length."""
    return np.floor(lengths * max_edit_ratio + 1e-9).astype(np.int64)


def embed(
    words: np.ndarray, starts: np.ndarray, num_steps: int, walk_seeds: np.ndarray
) -> np.ndarray:
    """Run one CGK walk per seed from each start and return the relative word offsets, indexed by step, walk, start."""
    multipliers = (
        mix64(walk_seeds + np.arange(num_steps, dtype=np.uint64)[:, None])[:, :, None]
        | 1
    )
    offsets = np.empty((num_steps, len(walk_seeds), len(starts)), np.int32)
    positions = np.tile(starts, (len(walk_seeds), 1))
    for step in range(num_steps):
        offsets[step] = positions - starts
        positions += (
            (words.take(positions, mode="clip") * multipliers[step]) >> 63
        ).view(np.int64)
    return offsets


def lsh_keys(
    words: np.ndarray,
    starts: np.ndarray,
    remaining: np.ndarray,
    width: int,
    first_walk: int,
    seed: int,
) -> np.ndarray:
    """Compute LSH keys for one batch of walks, with one column per window of ``min(width, remaining)`` words."""
    rng = np.random.default_rng([seed, width, first_walk])
    stratum_size = max(int(STEPS_PER_WORD * width / SAMPLED_STEPS), 1)
    walks = embed(
        words,
        starts,
        stratum_size * SAMPLED_STEPS,
        rng.integers(2**63, size=WALKS_PER_BATCH, dtype=np.uint64),
    )

    walk_idx = np.arange(WALKS_PER_BATCH).repeat(KEYS_PER_WALK)
    keys = rng.integers(2**63, size=(len(walk_idx), 1), dtype=np.uint64)
    for stratum in range(SAMPLED_STEPS):
        # Sample one step from each stratum of the walk, so that a key is not one common word repeated three times.
        offsets = walks[
            stratum * stratum_size + rng.integers(stratum_size, size=len(walk_idx)),
            walk_idx,
        ]
        symbols = words.take(starts + offsets, mode="clip") * (
            offsets < np.minimum(remaining, width)
        )
        keys = keys + symbols * (rng.integers(2**63, dtype=np.uint64) | np.uint64(1))
    return keys


def walks_for_recall(
    width: int, length: int, num_edits: int, target_recall: float, seed: int
) -> int:
    """Estimate the walks needed to reach ``target_recall`` on ``length``-word items with ``num_edits`` random edits."""
    rng = np.random.default_rng([seed, width])
    items = rng.integers(2**64, size=(RECALL_TRIALS, length), dtype=np.uint64)
    # Copies per word: 0 for a deletion, 1 for an unchanged or substituted word, 2 for an insertion before it.
    copies = np.ones(items.shape, np.int64)
    is_edited = rng.random(items.shape).argsort(axis=1) < num_edits
    copies[is_edited] = rng.integers(3, size=is_edited.sum())
    passages = items.ravel().repeat(copies.ravel())
    positions = (np.cumsum(copies) - copies.ravel()).reshape(items.shape)
    new_word_positions = positions[is_edited & (copies > 0)]
    passages[new_word_positions] = rng.integers(
        2**64, size=len(new_word_positions), dtype=np.uint64
    )

    missed = np.arange(RECALL_TRIALS)
    for first_walk in count(0, WALKS_PER_BATCH):
        item_keys = lsh_keys(
            items.ravel(), missed * length, np.array(length), width, first_walk, seed
        )
        passage_keys = lsh_keys(
            passages,
            positions[missed, 0],
            copies.sum(axis=1)[missed],
            width,
            first_walk,
            seed,
        )
        missed = missed[(item_keys != passage_keys).all(axis=0)]
        if len(missed) <= (1 - target_recall) * RECALL_TRIALS:
            return first_walk + WALKS_PER_BATCH


def _find_equal_pairs(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and key indices of all matches between ``probes`` and ``sorted_keys``."""
    low = np.searchsorted(sorted_keys, probes)
    sizes = np.searchsorted(sorted_keys, probes, "right") - low
    return np.arange(len(probes)).repeat(sizes), np.arange(sizes.sum()) + (
        low - np.cumsum(sizes) + sizes
    ).repeat(sizes)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    size = max(size, 1)
    return (values[start : start + size] for start in range(0, len(values), size))
