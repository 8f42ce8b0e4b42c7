"""Stable 64-bit hashes of words, word windows and character n-grams, as NumPy arrays for use inside tasks."""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Long texts are processed in chunks of this size to bound the memory used by temporary arrays and lists.
CHUNK_SIZE = 1 << 18

_SPACE = re.compile(rb"\s")
# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_EIGHT_SPACES = np.uint64(0x2020202020202020)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom unsigned 64-bit values using SplitMix64."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split the text on ASCII whitespace and yield its words in one or more consecutive chunks."""
    start = 0
    while separator := _SPACE.search(text, start + CHUNK_SIZE):
        yield text[start : separator.start()].split()
        start = separator.end()
    yield text[start:].split()


def word_hashes(text: bytes) -> np.ndarray:
    """Return one hash per word."""
    chunks = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in iter_word_chunks(text)
    ]
    return np.concatenate(chunks)


def batch_word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text.

    The hashes are not compatible with those from ``word_hashes``. Words of up to 16 bytes are read as one or two
    integers and hashed in NumPy, so only longer words require a Python call.
    """
    joined = b" ".join([b"", *texts, b" " * 8])
    chars = np.frombuffer(joined, np.uint8)
    is_space = (chars == ord(" ")) | (chars - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    # Words contain no spaces, so the XOR never zeroes a word byte and it cannot be confused with the masked padding.
    hashes = mix64(
        (uint64_view[starts] ^ _EIGHT_SPACES)
        & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    )
    long_idx = np.flatnonzero(lengths > 8)
    prefix_hashes = mix64(hashes[long_idx] + lengths[long_idx].view(np.uint64))
    hashes[long_idx] = mix64(
        prefix_hashes ^ uint64_view[starts[long_idx] + lengths[long_idx] - 8]
    )
    fallback_idx = long_idx[lengths[long_idx] > 16]
    spans = zip(starts[fallback_idx].tolist(), lengths[fallback_idx].tolist())
    hashes[fallback_idx] = np.fromiter(
        (xxh3_64_intdigest(joined[pos : pos + size]) for pos, size in spans), np.uint64
    )
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` word hashes."""
    if len(words) < width:
        return words[:0]
    return np.correlate(words, mix64(np.arange(width)) | 1, "valid")


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to ``2 ** bits`` buckets."""
    return ((hashes * _GOLDEN_RATIO_64) >> (64 - bits)).astype(np.int32)


def char_ngram_buckets(text: str, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams of the given sizes, as one array per chunk of text."""
    for start in range(0, len(text), CHUNK_SIZE):
        code_points = np.frombuffer(
            text[start : start + CHUNK_SIZE + sizes[-1] - 1].encode("utf-32-le"),
            np.uint32,
        )
        hashes = char_hashes = mix64(code_points)
        bucket_arrays = []
        for size in range(1, sizes.stop):
            if size > 1:
                hashes = hashes[:-1] * _MIX_MULTIPLIERS[0] + char_hashes[size - 1 :]
            if size in sizes:
                bucket_arrays.append(to_buckets(hashes[:CHUNK_SIZE], bits))
        yield np.concatenate(bucket_arrays)


def count_buckets(pieces: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct buckets across all input arrays, along with their counts."""
    buckets = np.empty(0, np.int32)
    counts = np.empty(0, np.int64)
    for chunk in pieces:
        new_buckets, new_counts = np.unique(chunk, return_counts=True)
        if len(buckets):
            new_buckets, inverse = np.unique(
                np.concatenate([buckets, new_buckets]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        buckets, counts = new_buckets, new_counts
    return buckets, counts.astype(np.float32)


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


class HashPrefilter:
    """A single-hash Bloom filter for fast membership tests, with no false negatives and about 1% false positives."""

    def __init__(self, members: np.ndarray):
        self._bits = min(len(members).bit_length() + 6, 31)
        self._marks = np.zeros(1 << self._bits - 3, np.uint8)
        buckets = to_buckets(members, self._bits)
        np.bitwise_or.at(self._marks, buckets >> 3, 1 << (buckets.astype(np.uint8) & 7))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        buckets = to_buckets(hashes, self._bits)
        return (
            self._marks.take(buckets >> 3) >> (buckets.astype(np.uint8) & 7) & 1
        ).view(bool)
