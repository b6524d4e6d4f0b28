"""Vectorized word hashing, shingling and minimizer selection for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratingscope.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class HashedWords(NamedTuple):
    """Word `hashes` and byte positions (`starts`), with per-text `offsets` into both arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


class Minimizers(NamedTuple):
    """Minimizer positions (`places`) and the starts of the `first` and `last` window selecting each."""

    places: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def within(self, offsets: np.ndarray, span: int) -> tuple[np.ndarray, "Minimizers"]:
        """Keep only windows of length `span` that lie within a single text.

        Returns the text indices and the minimizers, with positions relative to each text's start.
        """
        text_indices = np.searchsorted(offsets, self.places, "right") - 1
        first = np.maximum(self.first, offsets[text_indices])
        last = np.minimum(self.last, offsets[text_indices + 1] - span)
        is_valid = first <= last
        relative = (
            (column - offsets[text_indices])[is_valid]
            for column in (self.places, first, last)
        )
        return text_indices[is_valid], Minimizers(*relative)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of `data`, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace, lowercase A-Z and hash each word to 64 bits."""
    data, offsets = to_byte_buffer(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_start = in_word[1:] & ~in_word[:-1]
    is_end = in_word[:-1] & ~in_word[1:]
    is_start[offsets], is_end[offsets] = in_word[offsets + 1], in_word[offsets]
    starts = np.flatnonzero(is_start)
    lengths = np.flatnonzero(is_end) - starts
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    blocks = sliding_uint64(data | is_upper.view(np.uint8) * np.uint8(0x20))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (blocks[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return HashedWords(hashes, starts, np.searchsorted(starts, offsets))


def hash_ngrams(values: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """Hash every n-gram of `size` values spaced `stride` apart."""
    num_ngrams = max(0, len(values) - (size - 1) * stride)
    hashes = values[:num_ngrams].copy()
    for shift in range(stride, size * stride, stride):
        hashes *= _GOLDEN_GAMMA
        hashes += values[shift : shift + num_ngrams]
    return mix64(hashes)


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct `size`-word shingle hashes as a flat array with offsets.

    A text with fewer than `size` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded_starts = words.offsets[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + size * len(texts), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = words.hashes
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    shingles = hash_ngrams(padded, size)[
        concat_ranges(padded_starts, shingle_counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def select_minimizers(hashes: np.ndarray, window_size: int) -> Minimizers:
    """Select the leftmost minimum of each sliding window, so equal windows get the same minimizer."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    offsets = find_run_offsets(minima)
    return Minimizers(
        (minima[offsets[:-1]] & _LOW_32_BITS_MASK).view(np.int64),
        offsets[:-1],
        offsets[1:] - 1,
    )
