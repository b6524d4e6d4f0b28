"""Sort suffixes into front-coded runs and merge the runs with an LCP-aware loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). An LCP is the
length of the longest common prefix of a string and its predecessor.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratingscope.llm.arrays import lengths_to_offsets

_EXHAUSTED = -1, b""


class Strings(NamedTuple):
    """Short byte strings stored as the `rows` of a matrix, zero-padded beyond their `lengths`."""

    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Strings":
        """Extract the slices of `data` with the given starts and lengths."""
        width = int(lengths.max(initial=1))
        rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            starts
        ]
        rows *= np.arange(width, dtype=lengths.dtype) < lengths[:, None]
        return cls(rows, lengths)

    def take(self, indices: np.ndarray) -> "Strings":
        """Return the strings at the given indices."""
        return Strings(self.rows[indices], self.lengths[indices])

    def sort_key(self) -> np.ndarray:
        """Return byte rows that preserve string order, even for strings containing zero bytes."""
        return np.hstack((self.rows, to_big_endian(self.lengths)))

    def lcps(self) -> np.ndarray:
        """Return the LCP of each string with its predecessor, or 0 for the first string."""
        mismatches = np.ones((len(self.rows), self.rows.shape[1] + 1), bool)
        np.not_equal(self.rows[1:], self.rows[:-1], out=mismatches[1:, :-1])
        min_lengths = np.minimum(self.lengths, np.roll(self.lengths, 1))
        return np.minimum(mismatches.argmax(axis=1), min_lengths).astype(
            self.lengths.dtype
        )

    def tails(self, lcps: np.ndarray) -> np.ndarray:
        """Front-code the strings: drop the first `lcps` bytes of each and concatenate the rest."""
        columns = np.arange(self.rows.shape[1], dtype=self.lengths.dtype)
        return self.rows[(columns >= lcps[:, None]) & (columns < self.lengths[:, None])]


def to_big_endian(values: np.ndarray) -> np.ndarray:
    """Encode integers as order-preserving byte rows. Values must be non-negative."""
    return values.astype(">u4").view(np.uint8).reshape(-1, 4)


def concat_sort_keys(*keys: np.ndarray) -> np.ndarray:
    """Concatenate byte rows into composite string keys that NumPy can sort and compare."""
    rows = np.hstack(keys)
    return rows.view(f"S{rows.shape[1]}").ravel()


def read_run(
    lcps: np.ndarray, lengths: np.ndarray, tails: bytes
) -> Iterator[tuple[int, bytes]]:
    """Iterate over a front-coded run as (LCP, tail) pairs."""
    bounds = pairwise(lengths_to_offsets(lengths - lcps).tolist())
    return zip(lcps.tolist(), (tails[start:end] for start, end in bounds))


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> tuple[list[int], list[int]]:
    """Merge sorted runs and return the run index and LCP of each non-empty string, in merged order.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. Along the
    path of the last emitted string, these LCPs are all relative to that string, as is the LCP
    stored with its successor. Of two such strings, the one with the longer LCP sorts first, so
    bytes are compared only on a tie, and only beyond the known prefix.
    """
    num_leaves = 1 << max(0, len(runs) - 1).bit_length()
    runs = [*runs, *[iter(())] * (num_leaves - len(runs))]
    # Start each run with an empty sentinel string, with the left child winning at every node.
    heads = [b""] * num_leaves
    loser_lcps = [0] * num_leaves
    depth = num_leaves.bit_length() - 1
    losers = [
        ((2 * node + 1) << (depth - node.bit_length())) - num_leaves
        for node in range(num_leaves)
    ]
    winner, run_ids, lcps = 0, [], []
    while True:
        lcp, tail = next(runs[winner], _EXHAUSTED)
        heads[winner] = heads[winner][:lcp] + tail
        node = winner + num_leaves
        while node := node >> 1:
            if loser_lcps[node] > lcp:
                winner, lcp, losers[node], loser_lcps[node] = (
                    losers[node],
                    loser_lcps[node],
                    winner,
                    lcp,
                )
            elif loser_lcps[node] == lcp >= 0:
                current = heads[winner]
                other = heads[losers[node]]
                limit = min(len(current), len(other))
                difference = int.from_bytes(current[lcp:limit]) ^ int.from_bytes(
                    other[lcp:limit]
                )
                loser_lcps[node] = prefix_len = limit - (
                    difference.bit_length() + 7 >> 3
                )
                if (
                    other[prefix_len : prefix_len + 1]
                    < current[prefix_len : prefix_len + 1]
                ):
                    winner, losers[node] = losers[node], winner
        if lcp < 0:
            return run_ids, lcps
        if heads[winner]:
            run_ids.append(winner)
            lcps.append(lcp)
