"""What one task does in a vector search: find the best items of a block for a batch of queries.

Built-in functions could do this only by producing a row for every pair. A matrix product scores
the block at once, and only each query's best items leave the task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks receive this module's code with their closure, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSINE_DECIMALS = 9
SCORES_PER_BATCH = 1 << 20
_MIN_QUERIES_PER_BATCH = 16

Pairs = tuple[np.ndarray, np.ndarray]
"""Positions of queries, in ascending order, and the positions of their items."""


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    numbers = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return numbers.astype(np.float64).reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray, kind: type = np.float32) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    starts = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(starts, matrix.astype(kind, copy=False).ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale every row to length 1; zero rows stay zero."""
    lengths = np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(lengths == 0, 1, lengths)


def find_nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    """For each vector a row with the positions of its `count` best aligned centres, best first."""

    def closest(chunk: np.ndarray) -> np.ndarray:
        distances = -chunk @ centres.T
        if count == 1:
            return distances.argmin(axis=1, keepdims=True)
        # Only centres within the distance of the last wanted one have to be put in order.
        bars = np.partition(distances, count - 1, axis=1)[:, count - 1, None]
        rows, near = np.nonzero(distances <= bars)
        in_order = near[np.lexsort((distances[rows, near], rows))]
        return in_order[
            np.searchsorted(rows, np.arange(len(chunk)))[:, None] + np.arange(count)
        ]

    chunks = np.array_split(
        vectors, 1 + len(vectors) * len(centres) // SCORES_PER_BATCH
    )
    return np.concatenate([closest(chunk).astype(np.int32) for chunk in chunks])


def cell_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """A task's `share` of each `place` in a table of every centre's members and their sum."""
    table = np.zeros((len(centres), centres.shape[1] + 1))
    for batch in batches:
        points = normalize_rows(as_matrix(batch["features"]))
        counted = np.insert(points, 0, 1, axis=1)
        np.add.at(table, find_nearest_centroids(points, centres, 1).ravel(), counted)
    places = np.flatnonzero(table)
    yield pa.record_batch({"place": places, "share": table.flat[places]})


class ItemBlock:
    """A block of `item_id` and `features` that fits in the memory of a task."""

    def __init__(self, items: pa.Table, cosine: bool):
        items = items.sort_by("item_id")
        self.cosine = cosine
        self.ids = items["item_id"].combine_chunks()
        self.columns = np.ascontiguousarray(self._vectors(items).T)
        longest = np.linalg.norm(self.columns, axis=0).max() or 1.0
        self.rough_columns = (self.columns / longest).astype(np.float32)
        self.by_position = -np.arange(len(self.ids), dtype=np.float32)

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """For each `query_id` yield its `k` best items that are not in its `excluded` list."""
        owners, barred = self._excluded_pairs(queries["excluded"])
        step = max(_MIN_QUERIES_PER_BATCH, SCORES_PER_BATCH // len(self.ids))
        for start in range(0, len(queries), step):
            chunk = queries.slice(start, step)
            vectors = self._vectors(chunk)
            wanted = chunk["k"].to_numpy()
            here = slice(*np.searchsorted(owners, [start, start + step]))
            excluded = owners[here] - start, barred[here]
            rows, items = self._contenders(vectors, int(wanted.max()), excluded)

            # Adding in double precision and in element order makes equal vectors tie exactly,
            # and gives the same score however the work was split.
            scores = np.zeros(len(rows))
            for query_values, item_values in zip(vectors.T, self.columns):
                scores += query_values[rows] * item_values[items]
            if self.cosine:
                scores = scores.clip(-1, 1)

            merit = scores.round(COSINE_DECIMALS) if self.cosine else scores
            order = np.lexsort((-merit, rows))  # Stable, so ties stay in id order.
            ranks = (
                np.arange(1, len(rows) + 1)
                - np.searchsorted(rows, np.arange(len(chunk)))[rows]
            )
            kept = ranks <= wanted[rows]
            yield pa.record_batch(
                {
                    "query_id": chunk["query_id"].take(rows[kept]),
                    "rank": ranks[kept].astype(np.int32),
                    "item_id": self.ids.take(items[order[kept]]),
                    "score": scores[order[kept]],
                    "k": wanted[rows[kept]],
                }
            )

    def _excluded_pairs(self, excluded: pa.ListArray) -> Pairs:
        places = pc.index_in(pc.list_flatten(excluded), self.ids)
        owners = pc.list_parent_indices(excluded).filter(places.is_valid())
        return owners.to_numpy(), places.drop_null().to_numpy()

    def _contenders(self, vectors: np.ndarray, k: int, excluded: Pairs) -> Pairs:
        """The pairs that reach a query's k-th best score, or miss it by a rounding error.

        This screening is in single precision, on vectors no longer than 1 to bound that error.
        """
        scores = normalize_rows(vectors).astype(np.float32) @ self.rough_columns
        # A zero vector ties with every item, so only the first ids contend.
        scores[~vectors.any(axis=1)] = self.by_position
        scores[excluded] = -np.inf

        # The k-th best among the winners of small groups is nearly as high, and cheaper to find.
        size = max(1, len(self.ids) // (8 * k))
        groups = len(self.ids) // size
        winners = scores[:, : size * groups].reshape(-1, size, groups).max(axis=1)
        cut = max(0, groups - k)
        slack = 2 * (len(self.columns) + 2) * np.finfo(np.float32).eps
        bar = np.partition(winners, cut, axis=1)[:, cut] - slack
        reached = scores >= np.maximum(bar, np.finfo(np.float32).min)[:, None]
        return np.divmod(np.flatnonzero(reached), len(self.ids))

    def _vectors(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(table["features"])
        return normalize_rows(matrix) if self.cosine else matrix
