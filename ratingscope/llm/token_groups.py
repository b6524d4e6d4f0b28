"""A group of token sets, stored as their union and each member's column indices into that union.

The unions of all groups form the token-group matrix of Li, Yu and Koudas, "LES3: Learning-based
Exact Set Similarity Search" (2021): a query's overlap with the union is an upper bound on its
overlap with any member.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ratingscope.llm.arrays import KEY_DTYPE, lengths_to_offsets, concat_ranges

_COLUMNS_PER_BLOCK = 4096
_FIELD_TYPES = KEY_DTYPE, np.int64, np.int64, np.int64, np.int32


def required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens each set must share with another to reach `threshold`."""
    return -(-sizes * threshold.numerator // threshold.denominator)


class TokenGroup(NamedTuple):
    """A sorted token `union`, with member `keys`, counts (`copies`), `sizes` and `columns` in it."""

    keys: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, members: Sequence[tuple[bytes, int, np.ndarray]]) -> "TokenGroup":
        """Build a group from (key, number of copies, non-empty token set) tuples."""
        keys, copies, token_sets = zip(*members)
        union, columns = np.unique(np.concatenate(token_sets), return_inverse=True)
        fields = keys, copies, list(map(len, token_sets)), union, columns
        return cls(*map(np.asarray, fields, _FIELD_TYPES))

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> "TokenGroup":
        """Deserialize a group produced by `pack`."""
        return cls(*map(np.frombuffer, packed, _FIELD_TYPES))

    def pack(self) -> list[bytes]:
        """Serialize the group to an array<binary> value."""
        return [field.tobytes() for field in self]

    def probes(
        self, shared_tokens: np.ndarray, group_counts: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return prefix-filter tokens. Another group must contain one of them to match any member.

        `shared_tokens` also occur in other groups, and `group_counts` gives the number of groups
        containing each. A member's prefix is its rarest tokens, one more than a match may lack.
        """
        frequencies = np.zeros(len(self.union), np.int64)
        frequencies[np.searchsorted(self.union, shared_tokens)] = group_counts
        rarest_first = self.columns[
            np.lexsort((frequencies[self.columns], self._rows()))
        ]
        max_missing = self.sizes - required_overlap(self.sizes, threshold)
        in_prefix = np.zeros(len(self.union), bool)
        in_prefix[
            rarest_first[
                concat_ranges(lengths_to_offsets(self.sizes)[:-1], max_missing + 1)
            ]
        ] = True
        return self.union[in_prefix & (frequencies > 0)]

    def links(self, other: "TokenGroup", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the member pairs whose Jaccard similarity reaches `threshold`.

        Rows are members of this group and columns are members of `other`. Exact overlaps are
        computed only for members with enough overlap with the union of `other`.
        """
        other_columns = np.searchsorted(other.union, self.union).clip(
            max=len(other.union) - 1
        )
        is_shared = other.union[other_columns] == self.union
        upper_bounds = np.add.reduceat(
            is_shared[self.columns], lengths_to_offsets(self.sizes)[:-1], dtype=int
        )
        is_candidate = upper_bounds >= required_overlap(self.sizes, threshold)
        overlap = np.zeros((len(self.keys), len(other.keys)), np.int64)
        if is_candidate.any():
            mask = is_shared[self.columns] & is_candidate[self._rows()]
            overlap += other._overlap(
                self._rows()[mask], other_columns[self.columns[mask]], len(upper_bounds)
            )
        union_sizes = self.sizes[:, None] + other.sizes - overlap
        return overlap * threshold.denominator >= union_sizes * threshold.numerator

    def _rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def _overlap(
        self, rows: np.ndarray, columns: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Compute exact query-member overlaps by multiplying incidence matrices."""
        overlap = np.zeros((num_queries, len(self.keys)), np.int64)
        for start in range(0, len(self.union), _COLUMNS_PER_BLOCK):
            width = min(_COLUMNS_PER_BLOCK, len(self.union) - start)
            query_matrix = _build_incidence_matrix(
                rows, columns - start, (num_queries, width)
            )
            member_matrix = _build_incidence_matrix(
                self._rows(), self.columns - start, (len(self.keys), width)
            )
            overlap += (query_matrix @ member_matrix.T).astype(np.int64)
        return overlap


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix = np.zeros(shape, np.float32)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
