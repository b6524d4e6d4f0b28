"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only a histogram of piece lengths is collected to the driver. The resulting bin-packing plan gives
the number of sequences for each combination of lengths, and the n-th piece of a given length is
assigned to the n-th slot of that length.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.arrays import (
    split_batches_by_size,
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
)
from ratingscope.llm.configuration_lp import Configuration, plan_bins
from ratingscope.llm.corpus import text_or_empty
from ratingscope.llm.tokenization import WordCachingTokenizer
from ratingscope.llm.workspace import workspace
from ratingscope.operators.skew import parallelism
from ratingscope.sources.scratch import materialize
from ratingscope.sources.tables import create_local_dataframe

_TEXT_BYTES_PER_BATCH = 4 << 20
_SALT_BUCKETS_PER_TASK = 32
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and `offset` in that sequence.

    Each document is encoded as its token ids followed by `end_id`. It is split only if it exceeds
    `capacity`, into pieces of exactly that length, except that the first may be shorter. Each row
    has the `doc_id`, `piece` index, `start` in the document, `length`, `ids_crc32` (a checksum of
    the ids as little-endian 32-bit integers) and, if `with_ids` is set, the `ids` themselves.

    Null and empty texts encode to just `end_id`. All rows are packed, including duplicates and
    those with null ids. Pieces of equal length are assigned to slots deterministically by content.
    Other columns are ignored. The tokenizer file only needs to exist on the driver.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCachingTokenizer(model.value)
        for batch in split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH):
            pieces = _split_into_pieces(
                batch["doc_id"], *tokenizer.encode(batch["text"]), capacity, end_id
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    with workspace(spark):
        pieces = materialize(
            texts.mapInArrow(
                encode_pieces, _PIECES_SCHEMA + ", ids array<int>" * with_ids
            )
        )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count

    # The size of the slot table depends only on the capacity, so it is safe to broadcast.
    slots = F.broadcast(_build_slots(spark, plan_bins(histogram)))
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("sequences") * F.col("times")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + slot_index % F.col("sequences")).alias(
                "sequence_id"
            ),
            F.expr("first_offset + length * ((rank - first_rank) DIV sequences)").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build each sequence's `ids` and piece `offsets` from `pack_documents(with_ids=True)`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    counts = -(-doc_lengths // capacity)
    rows = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_indices = concat_ranges(0, counts)
    ends = doc_lengths[rows] - (counts[rows] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    bounds = lengths_to_offsets(lengths)
    checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": to_list_column(ids, bounds),
        }
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` within each piece length, salting frequent lengths to avoid skew."""
    tokens = histogram * np.arange(len(histogram))
    load = np.maximum(
        histogram / max(1, histogram.sum()), tokens / max(1, tokens.sum())
    )
    salt_counts = (
        load * _SALT_BUCKETS_PER_TASK * parallelism(pieces.sparkSession)
    ).astype(int) + 1
    salts_per_length = F.split(F.lit(",".join(map(str, salt_counts))), ",").cast(
        "array<int>"
    )
    key_cols = ["doc_id", "piece", "ids_crc32"]
    salt = F.pmod(F.xxhash64(*key_cols), salts_per_length[F.col("length").cast("int")])
    salted = pieces.withColumn("salt", salt)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    buckets = salted.groupBy("length", "salt").count().withColumn("before", rank_offset)
    row_num = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*key_cols)
    )
    return salted.join(buckets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + row_num - 1
    )


def _build_slots(spark: SparkSession, plan: dict[Configuration, int]) -> DataFrame:
    """Build the slot table: the rank range and start position per configuration and length."""
    rows, next_rank, first_sequence = [], {}, 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n_pieces in configuration:
            first_rank = next_rank.get(length, 0)
            rows.append(
                (length, first_rank, n_pieces, first_sequence, n_sequences, offset)
            )
            next_rank[length] = first_rank + n_pieces * n_sequences
            offset += length * n_pieces
        first_sequence += n_sequences
    columns = (
        "length",
        "first_rank",
        "times",
        "first_sequence",
        "sequences",
        "first_offset",
    )
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} long" for name in columns)
    )
