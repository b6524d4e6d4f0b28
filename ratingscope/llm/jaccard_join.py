"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate documents with identical shingle sets into equivalence classes.
2. Prune classes that share too few shingles with the rest of the corpus to have a match.
3. Partition the remaining classes into size-bounded groups of similar classes, and store each group
   with the union of its tokens.
4. Join on each member's rarest tokens to find candidate groups.
5. Use the overlap with a group's union as an upper bound, and compare against the group's members
   only if that bound meets the threshold.

Grouping affects performance only, not results. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratingscope.llm import arrays
from ratingscope.llm.components import (
    TILE_SUMMARY_SCHEMA,
    connected_components,
    find_component_roots,
    summarise_tile,
)
from ratingscope.llm.corpus import (
    doc_key,
    id_from_row_key,
    to_keyed_bytes,
    unnest_row,
    nest_row,
)
from ratingscope.llm.hashing import mix64, build_shingle_sets
from ratingscope.llm.repeats import postings, find_repeated_tokens
from ratingscope.llm.token_groups import TokenGroup, required_overlap
from ratingscope.llm.workspace import Workspace, workspace
from ratingscope.sources.scratch import materialize

_TEXT_BYTES_PER_BATCH = 1 << 20
_GROUP_SCHEMA = pa.schema(
    {
        "circle": pa.binary(),
        "part": pa.int64(),
        "settled": pa.list_(pa.binary()),
        "n_tokens": pa.int64(),
        "group": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased, into shingles of `shingle_words` words.
    A shorter text is one shingle. Null and blank texts have none and never match, even each other.

    `count_links` also counts each document's links. This requires comparing all pairs in a cluster
    of near-duplicates, which is otherwise skipped once they are known to be connected.
    `group_members` and `group_tokens` limit the size of a group and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    count_links: bool = False
    group_members: int = 400
    group_tokens: int = 200_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and optionally `n_links` for each row.

        The component id is the smallest id in the connected component, and is null only if all its
        ids are. Duplicate rows are preserved and count as links to each other. Other columns are
        ignored, and empty input returns an empty result.
        """
        return self._label(docs).select(
            id_from_row_key("doc_key").alias("doc_id"),
            "n_shingles",
            id_from_row_key("root").alias("component_id"),
            *(["n_links"] if self.count_links else []),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping exactly one row with the smallest id per component."""
        root_keys = (
            self._label(docs).where(F.col("doc_key") == F.col("root")).select("doc_key")
        )
        root_docs = nest_row(docs, doc_key()).join(root_keys, "doc_key", "left_semi")
        return unnest_row(root_docs.dropDuplicates(["doc_key"]))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _label(self, docs: DataFrame) -> DataFrame:
        with workspace(docs.sparkSession) as work:
            schema = "doc_key binary, set_key binary, n_shingles long, needed long, prefix binary"
            profiles = work.store(
                to_keyed_bytes(docs).mapInArrow(self._profiles, schema)
            )
            classes = work.store(
                profiles.where(F.col("n_shingles") > 0)
                .groupBy("set_key", "n_shingles", "needed")
                .agg(F.min("doc_key").alias("node"), F.count("*").alias("copies"))
            )
            groups = self._group(work, docs, self._screen(work, classes, profiles))
            tiles = self._open(work, groups, self._candidates(work, groups))
            centre_edges = groups.select(F.explode("settled"), "circle")
            roots = connected_components(work, tiles.drop("links").union(centre_edges))

            labels = classes.join(roots, "node", "left")
            columns = [F.coalesce("root", "node", "doc_key").alias("root")]
            if self.count_links:
                link_counts = tiles.groupBy("node").agg(F.sum("links").alias("links"))
                labels = labels.join(link_counts, "node", "left").fillna(0, "links")
                columns.append(
                    F.zeroifnull(F.col("links") + F.col("copies") - 1).alias("n_links")
                )
            labels = labels.drop("n_shingles", "needed")
            labelled = work.join(profiles, labels, "set_key", "left")
            return materialize(labelled.select("doc_key", "n_shingles", *columns))

    def _screen(
        self, work: Workspace, classes: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Prefix-filter the classes and add `signature`, a blocking key similar ones tend to share.

        The signature is the smallest token whose frequency is near the median for the class, which
        excludes both rare tokens from its own edits and frequent tokens from boilerplate.
        """
        total_shingles = classes.select(F.sum("n_shingles")).first()[0] or 0
        prefixes = profiles.select("set_key", "prefix").distinct()
        prefix_fraction = 1.1 - self.threshold
        repeated = find_repeated_tokens(
            work, prefixes, _prefix_postings, total_shingles * prefix_fraction
        )
        entries = F.sort_array(F.collect_list(F.struct("holders", "token"))).alias(
            "entries"
        )
        by_class = (
            _with_token_frequency(work, repeated)
            .groupBy(F.col("owner").alias("set_key"))
            .agg(entries)
        )
        median = F.col("entries")[F.shiftright(F.size("entries"), 1)]["holders"]
        near_median = F.filter(
            "entries", lambda x: x["holders"].between(median / 2, median * 2)
        )
        return work.store(
            classes.join(by_class, "set_key")
            .where(F.size("entries") >= F.col("needed"))
            .select(
                "node",
                "copies",
                "n_shingles",
                F.array_min(near_median["token"]).alias("signature"),
                (F.size(near_median) / F.col("needed")).alias("typicality"),
            )
        )

    def _group(self, work: Workspace, docs: DataFrame, classes: DataFrame) -> DataFrame:
        """Block classes by signature. Split large blocks, replicating the centre to each part."""
        n_members = F.count("*")
        n_tokens = F.sum("n_shingles")
        n_parts = F.greatest(
            n_members / self.group_members, n_tokens / self.group_tokens
        )
        blocks = classes.groupBy("signature").agg(
            F.least(F.ceil(n_parts), F.count("*")).alias("parts"),
            F.max(F.struct("typicality", "copies", "node"))["node"].alias("centre"),
        )
        is_centre = (F.col("node") == F.col("centre")) & F.lit(not self.count_links)
        hashed_part = F.array(F.pmod(F.xxhash64("node"), F.col("parts")))
        assignments = work.join(classes, blocks, "signature").select(
            F.col("node").alias("doc_key"),
            "copies",
            "signature",
            is_centre.alias("is_centre"),
            F.when(is_centre, F.sequence(F.lit(0), F.col("parts") - 1))
            .otherwise(hashed_part)
            .alias("part"),
        )
        members = (
            to_keyed_bytes(docs)
            .join(assignments.hint("shuffle_hash"), "doc_key")
            .withColumn("part", F.explode("part"))
            .repartition("signature", "part")
            .sortWithinPartitions("signature", "part", F.desc("is_centre"), "doc_key")
        )
        schema = from_arrow_schema(_GROUP_SCHEMA)
        return work.store(members.mapInArrow(self._build_groups, schema))

    def _candidates(self, work: Workspace, groups: DataFrame) -> DataFrame:
        """Return candidate `circle` pairs where each side contains a probe token of the other."""
        total_tokens = groups.select(F.sum("n_tokens")).first()[0] or 0
        groups = groups.select("circle", "part", "group")
        matrix = find_repeated_tokens(work, groups, _union_postings, total_tokens)
        matrix = matrix.toDF("token", "circle", "part")
        entries = F.collect_list(F.struct("token", "holders")).alias("entries")
        by_group = (
            _with_token_frequency(work, matrix).groupBy("circle", "part").agg(entries)
        )
        probes = groups.join(by_group, ["circle", "part"])
        probes = probes.mapInArrow(self._probes, "token long, asker binary").distinct()
        return (
            probes.join(matrix.select("token", "circle").distinct(), "token")
            .where(F.col("asker") != F.col("circle"))
            .groupBy(F.least("asker", "circle"), F.greatest("asker", "circle"))
            .agg(F.bit_or(F.when(F.col("asker") < F.col("circle"), 1).otherwise(2)))
            .toDF("circle", "other_circle", "directions")
            .where(F.col("directions") == 3)
        )

    def _open(
        self, work: Workspace, groups: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Verify candidate group pairs, and self-join each group with no `settled` members."""
        left = groups.select("circle", "part", "group")
        right = left.toDF("other_circle", "other_part", "other")
        tiles = (
            candidates.join(left.drop("group"), "circle")
            .join(right.drop("other"), "other_circle")
            .join(left, ["circle", "part"])
            .join(right, ["other_circle", "other_part"])
            .select("group", "other")
        )
        self_join_tiles = groups.where(F.size("settled") == 0).select("group")
        tiles = tiles.unionByName(self_join_tiles, allowMissingColumns=True)
        return work.store(tiles.mapInArrow(self._compare, TILE_SUMMARY_SCHEMA))

    def _profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each shingle set's digest, size and `prefix` (its smallest tokens).

        For any matching pair, the first `needed` common tokens appear in both prefixes.
        """
        for batch in arrays.split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH):
            tokens, offsets = build_shingle_sets(batch["text"], self.shingle_words)
            sizes = np.diff(offsets)
            overlap = required_overlap(sizes, self._ratio)
            min_prefix_overlap = -(-overlap // 10)
            lengths = sizes - overlap + min_prefix_overlap
            prefixes = tokens[arrays.concat_ranges(offsets[:-1], lengths)]
            halves = (tokens, mix64(tokens.view(np.uint64)).view(np.int64))
            sums = np.stack(
                [np.diff(arrays.lengths_to_offsets(half)[offsets]) for half in halves],
                axis=1,
            )
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "set_key": arrays.to_key_column(
                        sums.view(arrays.KEY_DTYPE).ravel()
                    ),
                    "n_shingles": sizes,
                    "needed": min_prefix_overlap,
                    "prefix": arrays.to_binary_column(
                        prefixes, arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in arrays.split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH):
            tokens, offsets = build_shingle_sets(batch["text"], self.shingle_words)
            rows = batch.drop_columns("text").to_pylist()
            for row, row_tokens in zip(rows, np.split(tokens, offsets[1:-1])):
                yield {**row, "tokens": row_tokens}

    def _build_groups(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_tokens = [], 0
        for _, rows in groupby(self._members(batches), itemgetter("signature", "part")):
            rows = list({row["doc_key"]: row for row in rows}.values())
            buffer += self._settle(rows)
            n_tokens += sum(len(row["tokens"]) for row in rows)
            if n_tokens >= self.group_tokens:
                yield pa.RecordBatch.from_pylist(buffer, _GROUP_SCHEMA)
                buffer, n_tokens = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _GROUP_SCHEMA)

    def _settle(self, rows: list[dict]) -> Iterator[dict]:
        """Split the members into those connected to the centre (`settled`) and the rest.

        A group's `circle` is its first member's key. The connected groups from all parts of a block
        therefore share the centre's key and are never compared with each other.
        """
        members = list(map(itemgetter("doc_key", "copies", "tokens"), rows))
        full_group = TokenGroup.of(members)
        connected_mask = np.zeros(len(rows), bool)
        if rows[0]["is_centre"]:
            edges = full_group.links(full_group, self._ratio).nonzero()
            connected_mask = find_component_roots(len(rows), *edges) == 0
        for is_connected in set(connected_mask.tolist()):
            subset = list(compress(members, connected_mask == is_connected))
            group = full_group if len(subset) == len(members) else TokenGroup.of(subset)
            yield {
                "circle": subset[0][0],
                "part": rows[0]["part"],
                "settled": [key for key, _, _ in subset] if is_connected else [],
                "n_tokens": len(group.union),
                "group": group.pack(),
            }

    def _probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch["entries"].value_lengths())[:-1]
            entries = (
                np.split(f.to_numpy(), ends)
                for f in batch["entries"].flatten().flatten()
            )
            probes = [
                TokenGroup.unpack(packed).probes(tokens, frequencies, self._ratio)
                for packed, tokens, frequencies in zip(
                    batch["group"].to_pylist(), *entries
                )
            ]
            source_keys = np.repeat(
                arrays.to_key_array(batch["circle"]), list(map(len, probes))
            )
            yield pa.record_batch(
                {
                    "token": np.concatenate(probes),
                    "asker": arrays.to_key_column(source_keys),
                }
            )

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [self._compare_tile(**tile) for tile in batch.to_pylist()]
            )

    def _compare_tile(
        self, group: list[bytes], other: list[bytes] | None
    ) -> pa.RecordBatch:
        left = TokenGroup.unpack(group)
        if other is None:
            return summarise_tile(
                left.keys, left.copies, np.triu(left.links(left, self._ratio), 1)
            )
        other = TokenGroup.unpack(other)
        keys = np.append(left.keys, other.keys)
        copies = np.append(left.copies, other.copies)
        return summarise_tile(keys, copies, left.links(other, self._ratio))


def _with_token_frequency(work: Workspace, df: DataFrame) -> DataFrame:
    return work.join(
        df, df.groupBy("token").agg(F.count("*").alias("holders")), "token"
    )


def _prefix_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        data, offsets = arrays.to_byte_buffer(batch["prefix"])
        owners = np.repeat(arrays.to_key_array(batch["set_key"]), np.diff(offsets) // 8)
        yield postings(data.view(np.int64), owners)


def _union_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row in batch.to_pylist():
            yield postings(
                TokenGroup.unpack(row["group"]).union, row["circle"], row["part"]
            )
