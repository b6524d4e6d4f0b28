"""Exact substring deduplication with a sparse suffix array, built by a distributed merge sort.

Every window of `min_bytes` selects a content-defined anchor (its minimizer), so equal windows have
equal anchors at equal offsets. Only suffixes at anchors that occur more than once need sorting:

1. Each task sorts its suffixes and shuffles them as front-coded runs, partitioned by anchor. A
   suffix is truncated at the end of its last window and includes its `lead`, the bytes before it.
2. Loser trees merge the runs, producing the suffix array and its LCP array.
3. A window starting `d` bytes before its anchor equals that of another suffix if the two share `d`
   bytes of lead and a prefix of `min_bytes - d`. Only the first occurrence of a window is kept.

Hashes are used only to select and partition suffixes. Windows are compared by their bytes.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm import arrays
from ratingscope.llm.corpus import (
    doc_key,
    to_keyed_bytes,
    total_bytes,
    unnest_row,
    text_or_empty,
    nest_row,
)
from ratingscope.llm.expressions import concat_bytes, let
from ratingscope.llm.hashing import (
    Minimizers,
    sliding_uint64,
    hash_ngrams,
    select_minimizers,
)
from ratingscope.llm.repeats import postings, find_repeated_tokens
from ratingscope.llm.suffix_runs import (
    Strings,
    to_big_endian,
    concat_sort_keys,
    merge_runs,
    read_run,
)
from ratingscope.llm.workspace import workspace
from ratingscope.sources.scratch import materialize

_LOCATION_DTYPE = np.dtype([("lead", "<i2"), ("length", "<i2"), ("start", "<i4")])
_SUFFIX_DTYPE = np.dtype(
    [*_LOCATION_DTYPE.descr, ("doc", arrays.KEY_DTYPE), ("lcp", "<i2")]
)
_SPAN_DTYPE = np.dtype([("doc", arrays.KEY_DTYPE), ("start", "<i4"), ("end", "<i4")])
_SPANS_TYPE = "array<struct<start: int, end: int>>"

_WINDOWS_PER_BATCH = 1 << 15
_SUFFIXES_PER_SORT = 100_000
_SUFFIXES_PER_TASK = 150_000


@dataclass(frozen=True)
class SuffixDedup:
    """Removes every byte covered by a substring of `min_bytes` that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the
    same document, where the two may overlap. Substrings are matched against the original input and
    never cross document boundaries.

    An anchor with more than `max_anchor_count` occurrences is a hot key that would overload a task,
    so its windows are sorted and partitioned individually. This does not affect the result.
    """

    min_bytes: int = 100
    max_anchor_count: int = 50_000

    def __post_init__(self):
        if not 8 <= self.min_bytes < 1 << 15:
            raise ValueError("Repeated strings must be 8 to 32,767 bytes long")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add `removed_spans` (maximal removed byte ranges) and `kept_bytes` (the remaining text).

        `kept_bytes` is UTF-8, but a span boundary may split a character. Nothing is removed from
        null or short texts. Rows with the same id and text count as one document and get the same
        result. Null ids sort last. Existing columns with the same names are overwritten.
        """
        spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))

        def remove_spans(text: Column) -> Column:
            starts = F.concat(F.array(F.lit(0)), spans["end"])
            ends = F.concat(spans["start"], F.array(F.length(text)))
            segments = F.zip_with(
                starts,
                ends,
                lambda start, end: F.substring(text, start + 1, end - start),
            )
            return concat_bytes(segments)

        marked = nest_row(docs, doc_key()).join(self._spans(docs), "doc_key", "left")
        text = text_or_empty("row.text").cast("binary")
        return unnest_row(
            marked, removed_spans=spans, kept_bytes=let(text, remove_spans)
        )

    @property
    def _anchor_bytes(self) -> int:
        return 8 * max(1, self.min_bytes // 24)

    @property
    def _anchor_choices(self) -> int:
        return self.min_bytes - self._anchor_bytes + 1

    def _spans(self, docs: DataFrame) -> DataFrame:
        texts = to_keyed_bytes(docs)
        with workspace(docs.sparkSession) as work:
            expected_anchors = total_bytes(docs) * 2 / (self._anchor_choices + 1)
            anchors = find_repeated_tokens(work, texts, self._anchors, expected_anchors)
            hot_anchors = (
                anchors.groupBy("token")
                .count()
                .filter(F.col("count") > self.max_anchor_count)
            )
            is_hot = F.col("count").isNotNull()
            location = F.col("place")
            anchors_by_doc = (
                work.join(anchors, hot_anchors, "token", "left")
                .groupBy(F.col("owner").alias("doc_key"))
                .agg(
                    F.collect_set(F.when(~is_hot, location)).alias("plain"),
                    F.collect_set(F.when(is_hot, location)).alias("hot"),
                )
            )
            num_buckets = work.tasks_for(anchors.count(), _SUFFIXES_PER_TASK)
            runs = texts.join(anchors_by_doc, "doc_key").mapInArrow(
                lambda batches: self._runs(batches, num_buckets),
                "bucket int, suffixes binary, tails binary, leads binary, settled binary",
            )
            duplicates = runs.repartitionById(num_buckets, "bucket").mapInArrow(
                lambda batches: self._merge(batches, num_buckets),
                "bucket int, spans binary",
            )
            spans = duplicates.repartitionById(num_buckets, "bucket")
            return materialize(
                spans.mapInArrow(_merge_spans, f"doc_key binary, spans {_SPANS_TYPE}")
            )

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            data, offsets = arrays.to_byte_buffer(batch["text"])
            keys = arrays.to_key_array(batch["doc_key"])
            for base in range(0, len(data) - self.min_bytes + 1, _WINDOWS_PER_BATCH):
                blocks = sliding_uint64(
                    data[base : base + _WINDOWS_PER_BATCH + self.min_bytes - 1]
                )
                hashes = hash_ngrams(
                    blocks[:-7].copy(), self._anchor_bytes // 8, stride=8
                )
                minimizers = Minimizers(
                    *np.add(select_minimizers(hashes, self._anchor_choices), base)
                )
                rows, (starts, first, last) = minimizers.within(offsets, self.min_bytes)
                locations = _build_records(
                    _LOCATION_DTYPE,
                    starts - first,
                    last + self.min_bytes - starts,
                    starts,
                )
                yield postings(
                    hashes[offsets[rows] + starts - base],
                    keys[rows],
                    locations.view("<i8"),
                )

    def _runs(
        self, batches: Iterator[pa.RecordBatch], num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorter = _LocalSorter(batch.sort_by("doc_key"), num_buckets)
            for suffixes in _iter_chunks(
                sorter.suffixes_at("plain"), _SUFFIXES_PER_SORT
            ):
                yield from sorter.runs(suffixes, self._anchor_bytes)
            chunk_size = _SUFFIXES_PER_SORT // self._anchor_choices + 1
            for suffixes in _iter_chunks(sorter.suffixes_at("hot"), _SUFFIXES_PER_SORT):
                distinct, _, _, duplicate_batch = sorter.sort(suffixes)
                yield duplicate_batch
                for chunk in _iter_chunks(distinct, chunk_size):
                    yield from sorter.runs(self._windows_of(chunk), self.min_bytes)

    def _windows_of(self, suffixes: np.ndarray) -> np.ndarray:
        counts = suffixes["lead"].astype(int) + suffixes["length"] - self.min_bytes + 1
        windows = np.repeat(suffixes, counts)
        windows["start"] = arrays.concat_ranges(
            suffixes["start"] - suffixes["lead"], counts
        )
        windows["lead"], windows["length"] = 0, self.min_bytes
        return windows

    def _merge(
        self, batches: Iterator[pa.RecordBatch], num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge a bucket's sorted runs and yield its duplicate spans, bucketed by document."""
        rows = [row for batch in batches for row in batch.to_pylist()]
        suffixes, leads, known_spans = (
            np.frombuffer(b"".join(row[column] for row in rows), dtype)
            for column, dtype in (
                ("suffixes", _SUFFIX_DTYPE),
                ("leads", np.uint8),
                ("settled", _SPAN_DTYPE),
            )
        )
        runs = [
            (np.frombuffer(row["suffixes"], _SUFFIX_DTYPE), row["tails"])
            for row in rows
        ]
        run_ids, lcps = merge_runs(
            [
                read_run(run["lcp"], run["length"], tails)
                for run, tails in runs
                if len(run)
            ]
        )
        suffix_array = np.argsort(np.argsort(run_ids, kind="stable"))
        lcps = np.array(lcps, np.int16)

        matches_previous = lcps >= self._anchor_bytes
        shares_anchor = matches_previous | np.roll(matches_previous, -1)
        candidates = suffix_array[shares_anchor]
        lead_starts = arrays.lengths_to_offsets(suffixes["lead"])[candidates]
        leads = Strings.cut(leads, lead_starts, suffixes["lead"][candidates])
        spans = np.append(
            known_spans,
            self._repeats(suffixes.take(candidates), lcps[shares_anchor], leads),
        )

        doc_hashes = hash_ngrams(spans["doc"].copy().view(np.uint64), 2)[::2]
        order, bucket_ids, offsets = arrays.group_by_bucket(doc_hashes % num_buckets)
        packed = arrays.to_binary_column(spans.take(order), offsets)
        yield pa.record_batch({"bucket": bucket_ids, "spans": packed})

    def _repeats(
        self, suffixes: np.ndarray, lcps: np.ndarray, leads: Strings
    ) -> np.ndarray:
        """Return the duplicate spans of sorted suffixes. All windows of a suffix contain its anchor."""
        anchor_ids = np.cumsum(lcps < self._anchor_bytes)
        lead_order = np.argsort(
            concat_sort_keys(to_big_endian(anchor_ids), leads.sort_key()), kind="stable"
        )
        lead_lcps = leads.take(lead_order).lcps()
        lead_ranks = np.argsort(lead_order)
        position_ranks = np.unique(_position_sort_keys(suffixes), return_inverse=True)[
            1
        ]
        min_offsets = self.min_bytes - suffixes["length"]
        max_offsets = leads.lengths

        nearest, farthest = np.full((2, len(suffixes)), -1)
        for offset in range(self._anchor_choices):
            active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            prefix_ids = np.cumsum(lcps < self.min_bytes - offset)[active]
            lead_ids = np.cumsum(lead_lcps < offset)[lead_ranks[active]]
            window_ids = prefix_ids * (len(suffixes) + 1) + lead_ids
            order = np.argsort(window_ids, kind="stable")
            active = active[order]
            bounds = arrays.find_run_offsets(window_ids[order])
            first_ranks = np.repeat(
                np.minimum.reduceat(position_ranks[active], bounds[:-1]),
                np.diff(bounds),
            )
            duplicates = active[position_ranks[active] > first_ranks]
            nearest[duplicates[farthest[duplicates] < 0]] = offset
            farthest[duplicates] = offset
        starts = suffixes["start"] - farthest
        ends = suffixes["start"] - nearest + self.min_bytes
        return _build_records(_SPAN_DTYPE, suffixes["doc"], starts, ends)[farthest >= 0]


class _LocalSorter:
    """Sorts the suffixes of one batch of documents. The batch must be sorted by key."""

    def __init__(self, batch: pa.RecordBatch, num_buckets: int):
        self._batch, self._buckets = batch, num_buckets
        self._keys = arrays.to_key_array(batch["doc_key"])
        self._data, self._offsets = arrays.to_byte_buffer(batch["text"])

    def suffixes_at(self, column: str) -> np.ndarray:
        """Return suffix records for the locations listed in `column`."""
        locations = self._batch[column].flatten().to_numpy().view(_LOCATION_DTYPE)
        doc_keys = np.repeat(self._keys, self._batch[column].value_lengths())
        return _build_records(
            _SUFFIX_DTYPE,
            locations["lead"],
            locations["length"],
            locations["start"],
            doc_keys,
            0,
        )

    def sort(
        self, suffixes: np.ndarray
    ) -> tuple[np.ndarray, Strings, Strings, pa.RecordBatch]:
        """Return the sorted distinct suffixes, their bytes, their reversed leads and a `settled` row.

        When suffixes are equal, including their leads, only the first needs to be shuffled. The
        rest are known duplicates, and the `settled` row sends their spans to an arbitrary bucket.
        """
        starts = (
            self._offsets[np.searchsorted(self._keys, suffixes["doc"])]
            + suffixes["start"]
        )
        texts = Strings.cut(self._data, starts, suffixes["length"].copy())
        leads = Strings.cut(
            self._data[::-1], len(self._data) - starts, suffixes["lead"].copy()
        )
        sort_keys = concat_sort_keys(texts.sort_key(), leads.sort_key())
        position_order = np.argsort(starts)
        order = position_order[np.argsort(sort_keys[position_order], kind="stable")]
        offsets = arrays.find_run_offsets(sort_keys[order])
        first_indices = order[offsets[:-1]]
        duplicates = suffixes.take(
            order[starts[order] > np.repeat(starts[first_indices], np.diff(offsets))]
        )
        bounds = (
            duplicates["start"] - duplicates["lead"],
            duplicates["start"] + duplicates["length"],
        )
        spans = _build_records(_SPAN_DTYPE, duplicates["doc"], *bounds).tobytes()
        duplicate_batch = _build_run_batch(
            [zlib.crc32(spans) % self._buckets], [b""], [b""], [b""], [spans]
        )
        return (
            suffixes.take(first_indices),
            texts.take(first_indices),
            leads.take(first_indices),
            duplicate_batch,
        )

    def runs(self, suffixes: np.ndarray, prefix_bytes: int) -> Iterator[pa.RecordBatch]:
        """Yield one front-coded run per bucket, hash-partitioned on the first `prefix_bytes` bytes."""
        suffixes, texts, leads, duplicate_batch = self.sort(suffixes)
        weights = hash_ngrams(
            np.arange(1, prefix_bytes + 1, dtype=np.uint64), 1
        ).astype(np.uint32)
        hashes = np.einsum("ij,j", texts.rows[:, :prefix_bytes], weights)
        order, bucket_ids, offsets = arrays.group_by_bucket(
            hashes.astype(np.int64) * self._buckets >> 32
        )
        suffixes = suffixes.take(order)
        texts = texts.take(order)
        leads = leads.take(order)
        lcps = texts.lcps()
        lcps[offsets[:-1]] = 0
        suffixes["lcp"] = lcps
        yield duplicate_batch
        yield _build_run_batch(
            bucket_ids,
            arrays.to_binary_column(suffixes, offsets),
            arrays.to_binary_column(
                texts.tails(lcps),
                arrays.lengths_to_offsets(texts.lengths - lcps)[offsets],
            ),
            arrays.to_binary_column(
                leads.tails(0 * lcps), arrays.lengths_to_offsets(leads.lengths)[offsets]
            ),
            [b""] * len(bucket_ids),
        )


def _build_run_batch(bucket_ids, *binary_columns) -> pa.RecordBatch:
    names = ["bucket", "suffixes", "tails", "leads", "settled"]
    return pa.record_batch(
        [pa.array(bucket_ids, pa.int32()), *binary_columns], names=names
    )


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _iter_chunks(records: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (records[start : start + size] for start in range(0, len(records), size))


def _position_sort_keys(suffixes: np.ndarray) -> np.ndarray:
    """Return byte-string keys that sort suffixes by their position in the corpus."""
    doc_keys = (
        suffixes["doc"].copy().view(np.uint8).reshape(-1, arrays.KEY_DTYPE.itemsize)
    )
    return concat_sort_keys(doc_keys, to_big_endian(suffixes["start"]))


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans within each document."""
    spans = np.frombuffer(
        b"".join(arrays.to_byte_buffer(batch["spans"])[0] for batch in batches),
        _SPAN_DTYPE,
    )
    doc_keys = arrays.to_key_column(spans["doc"]).dictionary_encode()
    doc_offsets = doc_keys.indices.to_numpy().astype(np.int64) << 32
    starts = np.sort(doc_offsets + spans["start"])
    ends = np.sort(doc_offsets + spans["end"])
    is_new_span = starts > np.append(-1, ends)[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    offsets = np.searchsorted(starts >> 32, np.arange(len(doc_keys.dictionary) + 1))
    merged = arrays.to_list_column(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets
    )
    yield pa.record_batch({"doc_key": doc_keys.dictionary, "spans": merged})
