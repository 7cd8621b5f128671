"""A run-length Burrows-Wheeler (BWT) index of one block of passages, sampled at run boundaries.

Implements the parts of the r-index needed to match a text against itself. See Gagie, Navarro and
Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space"
(JACM 2020).
"""

from typing import NamedTuple

import numpy as np

from assaylake.llm.arrays import run_starts


class RunIndex(NamedTuple):
    """The run-length encoded BWT of `text`, with suffix array samples at both ends of each run."""

    text: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> "RunIndex":
        """Index the passages `data[bounds[i]:bounds[i + 1]]`.

        A unique sentinel follows each passage so that matches cannot cross passage boundaries.
        Passage i therefore starts at `bounds[i] + i` in `text`.
        """
        text = np.insert(
            data.astype(np.int32), bounds[1:], 256 + np.arange(len(bounds) - 1)
        )
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        first_rows = run_starts(bwt)
        lengths = np.diff(first_rows, append=len(text))
        last_rows = first_rows + lengths - 1
        return cls(
            text,
            bwt[first_rows],
            lengths,
            suffix_array[first_rows],
            suffix_array[last_rows],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position of `text`.

        The longest match is always with an adjacent suffix in the suffix array. Adjacent suffixes
        within a run are preceded by the same symbol, so their match continues one that began a
        position earlier. New matches therefore begin only at the samples on run boundaries, and a
        single pass over the text propagates them forward.
        """
        prev_suffixes = self.last_suffixes[:-1]
        next_suffixes = self.first_suffixes[1:]
        lcp = _common_prefix_lengths(self.text, prev_suffixes, next_suffixes)
        positions = np.arange(len(self.text))
        match_ends = positions.copy()
        match_ends[prev_suffixes] = prev_suffixes + lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        return np.maximum.accumulate(match_ends) - positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end in a unique sentinel."""
    positions = np.arange(len(text))
    bits = max(len(text), int(text.max())).bit_length()
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_pairs = ranks << bits
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        if 3 * bits < 64:
            # Packing the position into the sort key is several times faster than using argsort.
            order = np.sort(rank_pairs << bits | positions) & ((1 << bits) - 1)
        else:
            order = np.argsort(rank_pairs)
        rank_pairs = rank_pairs[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(rank_pairs[1:] != rank_pairs[:-1])
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_length *= 2


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct start positions."""
    lcp = np.zeros(len(left), np.int64)
    active, length = np.arange(len(left)), 0
    while len(active):
        lcp[active] = length
        is_match = text[length:][left] == text[length:][right]
        active = active[is_match]
        left = left[is_match]
        right = right[is_match]
        length = length + 1
    return lcp
