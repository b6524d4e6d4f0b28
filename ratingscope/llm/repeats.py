"""Find all occurrences of the hashed tokens that appear more than once in a large corpus.

Most tokens occur only once and are irrelevant to duplicate detection. They are filtered out in a
single shuffle of packed arrays, so only repeated tokens need to be expanded into rows.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingscope.llm.arrays import (
    KEY_DTYPE,
    to_binary_column,
    to_byte_buffer,
    group_by_bucket,
    to_key_column,
    concat_ranges,
    find_run_offsets,
)
from ratingscope.llm.workspace import Workspace

POSTING_DTYPE = np.dtype([("token", "<i8"), ("owner", KEY_DTYPE), ("place", "<i8")])

Extractor = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

_POSTINGS_PER_TASK = 1_000_000
_POSTINGS_PER_BATCH = 300_000


def postings(
    tokens: np.ndarray, owners: np.ndarray, positions: np.ndarray | int = 0
) -> np.ndarray:
    """Build posting records from tokens, their source row keys and caller-defined positions."""
    records = np.empty(len(tokens), POSTING_DTYPE)
    records["token"], records["owner"], records["place"] = (
        tokens.view(np.int64),
        owners,
        positions,
    )
    return records


def find_repeated_tokens(
    work: Workspace, df: DataFrame, extract: Extractor, estimated_count: float
) -> DataFrame:
    """Return the `token`, `owner` and `place` of each posting whose token occurs more than once.

    `extract` converts batches of `df` into `postings`. Their `estimated_count` sets the task count.
    """
    n_buckets = work.tasks_for(estimated_count, _POSTINGS_PER_TASK)
    packed = df.mapInArrow(
        lambda batches: (
            _pack_by_bucket(batch, n_buckets)
            for batch in _coalesce_postings(extract(batches))
        ),
        "bucket int, postings binary",
    )
    partitioned = packed.repartitionById(n_buckets, "bucket")
    return work.store(
        partitioned.mapInArrow(_keep_repeated, "token long, owner binary, place long")
    )


def _coalesce_postings(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _POSTINGS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _pack_by_bucket(batch: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition postings by token and pack each bucket into one row.

    Two postings in any bucket are enough to detect a repeat. For a token that is frequent in this
    batch, only two go to its usual bucket; the rest get a per-batch salt to reduce hot-key skew.
    """
    tokens = batch["token"].copy()
    token_order = np.argsort(tokens)
    run_offsets = find_run_offsets(tokens[token_order])
    hot_runs = np.flatnonzero(np.diff(run_offsets) >= 4)
    to_salt = token_order[
        concat_ranges(run_offsets[hot_runs] + 2, np.diff(run_offsets)[hot_runs] - 2)
    ]
    tokens[to_salt] += zlib.crc32(batch[:1].tobytes())
    order, bucket_ids, offsets = group_by_bucket(tokens % n_buckets)
    return pa.record_batch(
        {"bucket": bucket_ids, "postings": to_binary_column(batch.take(order), offsets)}
    )


def _keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bucket = np.frombuffer(
        b"".join(to_byte_buffer(batch["postings"])[0] for batch in batches),
        POSTING_DTYPE,
    )
    token_order = np.argsort(bucket["token"].copy())
    counts = np.diff(find_run_offsets(bucket["token"][token_order]))
    repeated = bucket.take(token_order[np.repeat(counts > 1, counts)])
    columns = {
        "token": repeated["token"],
        "owner": to_key_column(repeated["owner"]),
        "place": repeated["place"],
    }
    yield pa.record_batch(columns)
