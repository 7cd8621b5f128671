"""Vectorized 64-bit word hashing, n-gram hashing and winnowing over batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from assaylake.llm.arrays import sizes_to_offsets, expand_groups, flatten_bytes

# Word separator bytes: either whitespace only, or all non-alphanumeric ASCII characters.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text i have indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on the ASCII `separators`, lowercasing A-Z."""
    data, text_bounds = flatten_bytes(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        _ASCII_LOWER.take(data), starts, ends, np.searchsorted(starts, text_bounds)
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `data` in eight-byte blocks. Spans must be non-empty."""
    block_counts = (ends - starts + 7) >> 3
    span_indices, block_indices = expand_groups(block_counts)
    byte_offsets = starts[span_indices] + (block_indices << 3)
    remaining = (ends[span_indices] - byte_offsets).view(np.uint64)
    blocks = _sliding_uint64_view(data)[byte_offsets] << (
        (8 - np.minimum(remaining, 8)) << 3
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining * _GOLDEN_RATIO_64),
        sizes_to_offsets(block_counts)[:-1],
    )


def ngram_hashes(
    hashes: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Hash every n-gram of `length` units, given the hashes of `current_length`-unit n-grams."""
    while current_length < length:
        shift = min(current_length, length - current_length)
        hashes = mix64(hashes[:-shift] * _GOLDEN_RATIO_64 + hashes[shift:])
        current_length += shift
    return hashes


def byte_gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte n-gram starting at each offset."""
    block_size = min(length, 8)
    blocks = _sliding_uint64_view(data)[: max(len(data) - block_size + 1, 0)] << (
        64 - 8 * block_size
    )
    return ngram_hashes(mix64(blocks + _GOLDEN_RATIO_64), length, block_size)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Only the upper 32 bits are compared, so the lower 32 bits can hold the index. Selection depends
    only on the window's contents, so identical windows always select the same relative position.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_length = 1
    while current_length < window:
        shift = min(current_length, window - current_length)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_length += shift
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)
