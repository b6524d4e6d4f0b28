"""Near-duplicate embedding detection using learned binary codes and multi-index Hamming tables.

1. Deduplicate identical vectors and encode each as a binary code with one segment per hash table.
2. Within each bucket of each table, use only the codes to find vectors with a candidate match.
3. Fetch only those vectors and verify their candidates by exact cosine similarity.

Oversized buckets are split into blocks and compared pairwise in tiles of bounded size, so no
candidate is dropped. A pair is counted in the first table where it collides, and tiles emit one
row per vector rather than per pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    to_key_array,
    to_list_column,
    concat_ranges,
)
from ratingscope.llm.binary_codes import Quantiser, fit_quantiser
from ratingscope.llm.components import (
    TILE_SUMMARY_SCHEMA,
    connected_components,
    summarise_tile,
)
from ratingscope.llm.corpus import id_from_row_key, row_key
from ratingscope.llm.workspace import Workspace, workspace
from ratingscope.sources.scratch import materialize

_TILE_COLUMNS = ["table", "bucket", "low", "high"]
_MAX_KEY_BITS = 30


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with a cosine similarity of at least `min_cosine`, using an approximate index.

    The index is fitted on at most `sample_size` vectors but covers the full dataset. It is sized to
    reach `recall` for pairs right at `min_cosine`, so recall is higher for more similar pairs. The
    key length targets about `bucket_size` vectors per bucket. `block_size` bounds the tile size.
    """

    min_cosine: float = 0.9
    recall: float = 0.98
    sample_size: int = 4096
    bucket_size: int = 128
    block_size: int = 512
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError("The cosine must be in (0, 1] and the recall in (0, 1)")

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` and `kept` for each (vec_id, embedding) row.

        The component id is the smallest id in the connected component (nulls last), and the row
        with that id is kept. Vectors that are null, empty or all zeros, or contain a null or
        non-finite element, are never linked; neither are pairs of different lengths. Duplicate rows
        are linked to each other. Other columns are ignored, and empty input gives an empty result.
        """
        vector = F.col("embedding")
        is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
        is_valid = is_finite & F.exists(vector, lambda x: x != 0)
        content_hash = F.concat_ws(
            ":", F.xxhash64(vector), F.xxhash64(F.lit(1), vector)
        )
        keyed_df = embeddings.select(
            row_key(F.col("vec_id"), vector).alias("vec_key"),
            F.when(is_valid, content_hash).alias("content"),
            vector,
        )
        with workspace(embeddings.sparkSession) as work:
            vectors = work.store(
                keyed_df.dropna(subset="content")
                .groupBy("content")
                .agg(F.min("vec_key"), F.count("*"), F.first(vector))
                .toDF("content", "node", "copies", "embedding")
            )
            tile_summaries = self._search(work, vectors)
            link_counts = tile_summaries.groupBy("node").agg(
                F.sum("links").alias("links")
            )
            labels = (
                vectors.drop("embedding")
                .join(link_counts, "node", "left")
                .join(connected_components(work, tile_summaries), "node", "left")
            )
            vec_id = id_from_row_key("vec_key")
            component_id = id_from_row_key(F.coalesce("root", "node", "vec_key"))
            return materialize(
                work.join(keyed_df.drop("embedding"), labels, "content", "left").select(
                    vec_id.alias("vec_id"),
                    (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                        "n_links"
                    ),
                    component_id.alias("component_id"),
                    vec_id.eqNullSafe(component_id).alias("kept"),
                )
            )

    def _search(self, work: Workspace, vectors: DataFrame) -> DataFrame:
        quantiser = self._fit(vectors)
        codes = work.store(
            vectors.select("node", "embedding").mapInArrow(
                lambda batches: (_encode(batch, quantiser) for batch in batches),
                "node binary, code binary, keys array<int>",
            )
        )
        entries = codes.select(
            "node", "code", F.posexplode("keys").alias("table", "bucket")
        )
        entries = entries.withColumn("cell", F.struct("table", "bucket"))
        num_blocks = F.ceil(F.count("*") / self.block_size).alias("blocks")
        oversized_buckets = (
            entries.groupBy("cell").agg(num_blocks).filter(F.col("blocks") > 1)
        )
        num_blocks = F.coalesce("blocks", F.lit(1))
        tiled = (
            work.join(entries, oversized_buckets, "cell", "left")
            .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
            .withColumn("met", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
            .withColumns(
                {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
            )
            .select(*_TILE_COLUMNS, "block", "node", "code")
        )

        def filter_candidates(tile: pa.Table) -> pa.Table:
            tile, pair_mask = _candidates(tile, quantiser)
            has_candidate = np.zeros(len(tile), bool)
            has_candidate[: len(pair_mask)] = pair_mask.any(axis=1)
            has_candidate[len(tile) - pair_mask.shape[1] :] |= pair_mask.any(axis=0)
            return pa.table(tile.filter(has_candidate))

        def verify_candidates(tile: pa.Table) -> pa.Table:
            tile, pair_mask = _candidates(tile, quantiser)
            rows = slice(len(pair_mask))
            columns = slice(len(tile) - pair_mask.shape[1], None)
            lengths = tile["embedding"].value_lengths().to_numpy()
            matrix = _to_scaled_matrix(tile["embedding"], lengths.max())
            norms = np.linalg.norm(matrix, axis=1)
            cosines = (
                matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
            )
            adjacency = (
                pair_mask
                & (cosines >= self.min_cosine)
                & (lengths[rows, None] == lengths[columns])
            )
            keys = to_key_array(tile["node"])
            copies = tile["copies"].to_numpy()
            return pa.table(summarise_tile(keys, copies, adjacency))

        candidates = tiled.groupBy(*_TILE_COLUMNS).applyInArrow(
            filter_candidates, tiled.schema.toNullable()
        )
        with_vectors = candidates.join(vectors.drop("content"), "node")
        return work.store(
            with_vectors.groupBy(*_TILE_COLUMNS).applyInArrow(
                verify_candidates, TILE_SUMMARY_SCHEMA
            )
        )

    def _fit(self, vectors: DataFrame) -> Quantiser:
        sample_df = (
            vectors.orderBy("content").limit(self.sample_size).select("embedding")
        )
        sample = sample_df.toArrow()["embedding"].combine_chunks()
        if not len(sample):
            return Quantiser(np.zeros(1), np.zeros((1, 1, 0)), 0)
        unit_vectors = _to_unit_vectors(sample, sample.value_lengths().to_numpy().max())
        key_bits = min(
            max(round(math.log2(vectors.count() / self.bucket_size)), 1), _MAX_KEY_BITS
        )
        return fit_quantiser(
            unit_vectors, key_bits, self.min_cosine, self.recall, self.seed
        )


def _encode(batch: pa.RecordBatch, quantiser: Quantiser) -> pa.RecordBatch:
    keys = quantiser.encode(_to_unit_vectors(batch["embedding"], len(quantiser.centre)))
    offsets = keys.shape[1] * np.arange(len(batch) + 1)
    columns = to_binary_column(keys.ravel(), offsets), to_list_column(
        keys.ravel(), offsets
    )
    return pa.record_batch([batch["node"], *columns], names=["node", "code", "keys"])


def _candidates(
    tile: pa.Table, quantiser: Quantiser
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the tile sorted by block, and a mask that marks each candidate pair once.

    The mask's rows correspond to the first block and its columns to the last.
    """
    tile = pa.concat_batches(tile.to_batches()).sort_by("block")
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    codes = to_byte_buffer(tile["code"])[0].view(np.int32).reshape(len(tile), -1)
    block_ids = tile["block"].to_numpy()
    pair_mask = quantiser.retrieve(
        codes[block_ids == low], codes[block_ids == high], table
    )
    return tile, np.triu(pair_mask, 1) if low == high else pair_mask


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to `width` columns.

    Each row is scaled by a power of two, which preserves cosine similarity and guards against
    overflow and underflow when values are squared.
    """
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = concat_ranges(0, lengths)
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)
