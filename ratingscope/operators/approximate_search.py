"""Approximate nearest-neighbour searches that trade recall for speed. Scores remain exact.

How many items can be pruned depends on the vectors, so neither search uses a fixed setting. Each
first runs an exact search on a random sample of the queries, then prunes only as far as the sample
still meets the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.limits import SizeThresholds
from ratingscope.operators.ranking import top_n_per_group
from ratingscope.operators.sampling import SEED, sample_n_rows, sample_rows
from ratingscope.operators.skew import repartition_for_fan_out
from ratingscope.operators.vector_block import (
    as_list_array,
    as_matrix,
    cell_sums,
    find_nearest_centroids,
    normalize_rows,
)
from ratingscope.operators.vector_search import (
    find_nearest_items,
    prepare_queries,
    search_cells,
)
from ratingscope.session import run_concurrently
from ratingscope.sources.scratch import checkpoint
from ratingscope.sources.tables import create_local_dataframe

_POINTS_PER_CENTRE = 32
_KMEANS_ITERATIONS = 3


@dataclass(frozen=True)
class RecallTarget:
    """The target recall and the number of sampled queries used to estimate it."""

    recall: float = 0.96
    sample_size: int = 400


def shortlist_search(
    queries: DataFrame, items: DataFrame, k: int, target: RecallTarget = RecallTarget()
) -> DataFrame:
    """Find the top `k` items by dot product, searching only items returned for a sampled query.

    With dot-product scoring, a small part of the catalogue accounts for nearly all top-k results.
    The fraction of sampled results from items seen exactly once estimates the fraction from unseen
    items (Good-Turing estimation). If it is too large, fall back to searching all items.
    """
    sample = checkpoint(sample_n_rows(queries, target.sample_size, "query_id"))
    hit_counts = checkpoint(
        find_nearest_items(sample, items, k).groupBy("item_id").count()
    )
    (miss_rate,) = hit_counts.agg(
        F.count_if(F.col("count") == 1) / F.sum("count")
    ).first()
    if miss_rate is not None and miss_rate <= 1 - target.recall:
        # Small enough to broadcast: at most k items per sampled query.
        items = items.join(F.broadcast(hit_counts), "item_id", "left_semi")
    return find_nearest_items(queries, items, k)


def find_clustered_neighbours(
    items: DataFrame, k: int, target: RecallTarget = RecallTarget()
) -> DataFrame:
    """Find each item's nearest other items by cosine similarity, searching only its closest cell.

    Items are clustered by direction into about sqrt(n) overlapping cells, with each item indexed in
    its few closest cells. An item is therefore compared with a small multiple of sqrt(n) others
    instead of all n. Small inputs use a single cell.
    """
    spark = items.sparkSession
    limits = SizeThresholds.of(items.sparkSession)
    queries = items.select(F.col("item_id").alias("query_id"), "features")
    num_items = items.count()
    if not num_items:
        return find_nearest_items(queries, items, k)

    # Among items with identical vectors, only the first k + 1 can ever be returned.
    candidates = checkpoint(
        top_n_per_group(items, ["features"], ["item_id"], k + 1).drop("rank")
    )
    centres, ground_truth = run_concurrently(
        spark,
        partial(_fit_centres, candidates, k + 1),
        partial(_sample_exact_neighbours, queries, items, k, target.sample_size),
    )
    cells_per_item = _estimate_overlap_for_recall(ground_truth, centres, target.recall)
    (cell_queries, query_counts), (cell_items, item_counts) = run_concurrently(
        spark,
        partial(_place, prepare_queries(queries, items, k, skip_self=True), centres, 1),
        partial(_place, candidates, centres, cells_per_item),
    )

    count_blocks = partial(limits.blocks, width=centres.shape[1])
    cells = [
        (cell, count_blocks(query_counts[cell]), count_blocks(item_counts[cell]))
        for cell in query_counts
    ]
    grid = F.broadcast(
        create_local_dataframe(
            spark, cells, "cell int, query_blocks int, item_blocks int"
        )
    )
    num_tasks = limits.tasks(
        spark, sum(query_counts[cell] * item_counts[cell] for cell in query_counts)
    )
    return search_cells(
        cell_queries.join(grid, "cell"),
        cell_items.join(grid, "cell"),
        k,
        True,
        num_tasks,
    )


def _fit_centres(items: DataFrame, min_members: int) -> np.ndarray:
    """Run distributed spherical k-means, merging cells smaller than `min_members` into others."""
    num_items = items.count()
    num_centres = math.isqrt(num_items)
    points = sample_rows(
        items, num_centres * _POINTS_PER_CENTRE / num_items, ["item_id"]
    ).select("features")
    sums = as_matrix(sample_n_rows(items, num_centres, "item_id").toArrow()["features"])
    for _ in range(_KMEANS_ITERATIONS):
        centres = normalize_rows(sums)
        partial_sums = points.mapInArrow(
            partial(cell_sums, centres=centres), "place long, share double"
        )
        totals = (
            partial_sums.groupBy("place").agg(F.sum("share").alias("total")).toArrow()
        )
        cell_stats = np.zeros((len(centres), centres.shape[1] + 1))
        cell_stats.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
        cell_sizes = cell_stats[:, 0]
        sums = cell_stats[:, 1:]
    return (
        centres[cell_sizes >= min_members]
        if cell_sizes.max() >= min_members
        else centres[:1]
    )


def _sample_exact_neighbours(
    queries: DataFrame, items: DataFrame, k: int, size: int
) -> pa.Table:
    """Return `query` and `neighbour` vector pairs for the exact top `k` of `size` random queries."""
    # Skip zero vectors, for which any set of neighbours is correct.
    nonzero_queries = queries.filter(F.exists("features", lambda x: x != 0))
    sample = checkpoint(sample_n_rows(nonzero_queries, size, "query_id", SEED + 1))
    return (
        find_nearest_items(sample, items, k, cosine=True, skip_self=True)
        .join(sample.withColumnRenamed("features", "query"), "query_id")
        .join(items.withColumnRenamed("features", "neighbour"), "item_id")
        .select("query", "neighbour")
        .toArrow()
    )


def _estimate_overlap_for_recall(
    ground_truth: pa.Table, centres: np.ndarray, recall: float
) -> int:
    """Estimate how many cells each item must be indexed in to reach the target `recall`."""
    if not len(ground_truth):
        return 1
    query_cells = find_nearest_centroids(as_matrix(ground_truth["query"]), centres, 1)
    neighbour_cells = find_nearest_centroids(
        as_matrix(ground_truth["neighbour"]), centres, len(centres)
    )
    return 1 + math.ceil(
        np.quantile((neighbour_cells == query_cells).argmax(axis=1), recall)
    )


def _place(
    frame: DataFrame, centres: np.ndarray, copies: int
) -> tuple[DataFrame, dict[int, int]]:
    """Replicate each row to its `copies` closest cells; return the rows and the count per `cell`."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = find_nearest_centroids(
                as_matrix(batch["features"]), centres, copies
            )
            yield batch.append_column("cells", as_list_array(cells, np.int32))

    schema = frame.withColumn("cells", F.lit(None).cast("array<int>")).schema
    with_cells = checkpoint(
        repartition_for_fan_out(frame, frame.columns[0]).mapInArrow(add_cells, schema)
    )
    assigned = with_cells.select(*frame.columns, F.explode("cells").alias("cell"))
    return assigned, dict(assigned.groupBy("cell").count().collect())
