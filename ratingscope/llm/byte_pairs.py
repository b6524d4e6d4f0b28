"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

Documents are processed in blocks within their partitions. Each block is pre-tokenized into words,
and its distinct words are converted to arrays of byte tokens. Spark applies the ranked merges to
each word, using a rank map embedded in the plan as a literal, then reassembles the documents.

Words common to many blocks are encoded once up front and broadcast, up to a size limit. Texts are
never shuffled and words are deduplicated before counting, so frequent words cannot cause skew.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.arrays import split_batches_by_size, to_byte_buffer, to_list_column
from ratingscope.llm.corpus import text_or_empty
from ratingscope.llm.expressions import concat_bytes, let
from ratingscope.llm.tokenization import join_splittable_parts, split_at_spaces
from ratingscope.llm.workspace import workspace

# GPT-2 pre-tokenization pattern, used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 4_400_000
COMMON_WORD_BYTES = 12_000_000

_NO_MERGE = (1 << 24) - 1
_BUCKET_STRIDE = 40_503
_LONG_WORD_THRESHOLD = 64
_BLOCKS_PER_COUNT_GROUP = 9
_TOKENS_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE encoder and decoder. `pieces` is the vocabulary ordered by rank, which is the token id."""

    pieces: tuple[bytes, ...]

    @classmethod
    def from_rank_file(cls, path: str) -> "BytePairCodec":
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        pieces_by_rank = {
            int(rank): base64.b64decode(piece) for piece, rank in filter(None, lines)
        }
        return cls(
            tuple(
                pieces_by_rank.get(rank, b"") for rank in range(max(pieces_by_rank) + 1)
            )
        )

    def encode(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        common_bytes: int = COMMON_WORD_BYTES,
    ) -> DataFrame:
        """Tokenize each row of `docs`, returning `doc_id` and `ids` without special tokens.

        Null and empty texts produce no tokens. Null ids and duplicate rows are preserved; other
        columns are ignored. The block size (`block_bytes`) and the size limit for broadcast words
        (`common_bytes`) affect only speed and memory use.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        sc = docs.sparkSession.sparkContext
        broadcast_words = sc.broadcast(
            self._common_words(texts, block_bytes, common_bytes)
        )
        pa.default_memory_pool().release_unused()
        blocks = texts.mapInArrow(
            lambda batches: self._blocks(
                split_batches_by_size(batches, block_bytes), broadcast_words.value
            ),
            "known array<array<long>>, rare array<array<long>>, "
            "docs array<struct<doc_id: long, words: array<int>>>",
        )

        def encode_words(ranks: Column) -> Column:
            encoded_rare = F.transform(
                "rare", _BytePairMerger(ranks, len(self.pieces)).merge
            )
            return F.concat(F.col("known").cast("array<array<int>>"), encoded_rare)

        def assemble_documents(encoded_words: Column) -> Column:
            def assemble_document(doc: Column) -> Column:
                ids = F.flatten(
                    F.transform(
                        doc["words"], lambda word_index: encoded_words[word_index]
                    )
                )
                return F.struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

            return F.transform("docs", assemble_document)

        return blocks.select(
            F.inline(let(let(self._rank_map(), encode_words), assemble_documents))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, skipping null and unknown ids."""
        return ids_to_bytes(ids, self.pieces)

    def _ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces) if piece}

    def _rank_map(self) -> Column:
        """Build the rank lookup for all mergeable token pairs, as an array of small maps.

        Spark map lookups are linear scans, so pairs are hashed into buckets. There are more
        buckets than tokens, so the left token uniquely identifies a pair within its bucket.
        """
        ranks = self._ranks()
        buckets = [{} for _ in range(len(self.pieces) + 1)]
        for piece, rank in ranks.items():
            for split_pos in range(1, len(piece)):
                if piece[:split_pos] in ranks and piece[split_pos:] in ranks:
                    left = ranks[piece[:split_pos]]
                    right = ranks[piece[split_pos:]]
                    buckets[(left * _BUCKET_STRIDE + right) % len(buckets)][left] = rank
        return _large_literal(buckets, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )

    def _common_words(
        self, texts: DataFrame, block_bytes: int, max_bytes: int
    ) -> pa.Table:
        """Return `word` and `ids` for the words most common across blocks, up to `max_bytes` in total."""
        spark = texts.sparkSession

        def extract_distinct_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (
                split_at_spaces(b["text"])[0].dictionary
                for b in split_batches_by_size(batches, block_bytes)
            )
            while block_group := list(islice(parts, _BLOCKS_PER_COUNT_GROUP)):
                words = _pretokenize(pa.chunked_array(block_group).unique()).values
                yield pa.record_batch({"word": words.unique()})

        def get_initial_tokens(words: pa.Array) -> pa.Array:
            return self._first_tokens(words)

        def apply_merges(ranks: Column) -> Column:
            return _BytePairMerger(ranks, len(self.pieces)).merge(F.col("tokens"))

        with workspace(spark) as scratch:
            word_counts = (
                texts.mapInArrow(extract_distinct_words, "word binary")
                .groupBy("word")
                .count()
            )
            word_counts = scratch.store(word_counts.filter(F.col("count") > 1))
            sizes = sorted(
                word_counts.groupBy("count").agg(F.sum(F.length("word"))).collect()
            )[::-1]
            running_totals = accumulate(size for _, size in sizes)
            count_cutoff = next(
                (
                    count
                    for (count, _), total in zip(sizes, running_totals)
                    if total > max_bytes
                ),
                0,
            )
            return (
                word_counts.filter(F.col("count") > count_cutoff)
                .repartition(spark.sparkContext.defaultParallelism, "word")
                .withColumn(
                    "tokens", F.arrow_udf(get_initial_tokens, "array<long>")("word")
                )
                .select("word", let(self._rank_map(), apply_merges).alias("ids"))
                .toArrow()
            )

    def _first_tokens(self, words: pa.Array) -> pa.Array:
        """Convert words to their initial byte tokens.

        A word that is in the vocabulary maps directly to its token, even if no merges produce it.
        """
        vocabulary = pa.array(self.pieces, pa.binary())
        byte_tokens = pc.index_in([bytes([byte]) for byte in range(256)], vocabulary)
        vocab_ids, (data, offsets) = pc.index_in(words, vocabulary), to_byte_buffer(
            words
        )
        single_tokens = to_list_column(vocab_ids, np.arange(len(vocab_ids) + 1))
        tokens = pc.if_else(
            vocab_ids.is_valid(),
            single_tokens,
            to_list_column(byte_tokens.take(data), offsets),
        )
        return tokens.cast(_TOKENS_TYPE)

    def _blocks(
        self, batches: Iterator[pa.RecordBatch], common_words: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per batch: its `known` and `rare` words, and `docs` as indices into them."""
        for batch in batches:
            pa.default_memory_pool().release_unused()
            parts, offsets = split_at_spaces(batch["text"])
            words_by_part = _pretokenize(parts.dictionary)
            words = words_by_part.values.dictionary_encode()
            matches = pc.index_in(common_words["word"], words.dictionary)
            known_indices = matches.drop_null().to_numpy()
            rare_indices = np.delete(np.arange(len(words.dictionary)), known_indices)
            word_indices = pa.array(
                np.argsort(np.append(known_indices, rare_indices)), pa.int32()
            ).take(words.indices)
            indices_by_part = pa.ListArray.from_arrays(
                words_by_part.offsets, word_indices
            ).take(parts.indices)
            indices_by_doc = to_list_column(
                indices_by_part.values, indices_by_part.offsets.to_numpy()[offsets]
            )
            row = {
                "known": common_words["ids"]
                .filter(matches.is_valid())
                .cast(_TOKENS_TYPE)
                .combine_chunks(),
                "rare": self._first_tokens(words.dictionary.take(rare_indices)),
                "docs": pa.StructArray.from_arrays(
                    [batch["doc_id"], indices_by_doc], ["doc_id", "words"]
                ),
            }
            yield pa.record_batch(
                {
                    name: to_list_column(items, np.array([0, len(items)]))
                    for name, items in row.items()
                }
            )


def _pretokenize(parts: pa.Array) -> pa.ListArray:
    """Split each text part into words using `SPLIT_PATTERN`."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    joined = join_splittable_parts(parts).to_pylist()
    words = pa.array(
        (word for text in joined for word in find_words(text)), pa.binary()
    )
    return to_list_column(
        words, np.searchsorted(to_byte_buffer(words)[1], to_byte_buffer(parts)[1])
    )


def ids_to_bytes(ids: Column | str, vocabulary: Sequence[bytes]) -> Column:
    """Concatenate `vocabulary[id]` for an array of token ids, skipping out-of-range ids."""
    encoded = [base64.b64encode(piece).decode() for piece in vocabulary]
    pieces = _large_literal(encoded, "array<binary>").cast("array<string>")
    return concat_bytes(F.transform(ids, lambda token: F.get(pieces, token)))


@dataclass(frozen=True)
class _BytePairMerger:
    """Applies BPE merges to one word. `edge` is an out-of-vocabulary sentinel id that never merges."""

    ranks: Column
    edge: int

    def merge(self, word: Column) -> Column:
        """Merge a word's byte tokens into its final token ids."""
        merged = F.when(F.size(word) < _LONG_WORD_THRESHOLD, self._pair_by_pair(word))
        return merged.otherwise(self._rank_by_rank(word)).cast("array<int>")

    def _rank(self, left: Column, right: Column) -> Column:
        bucket = ((left * _BUCKET_STRIDE + right) % (self.edge + 1)).cast("int")
        return F.coalesce(self.ranks[bucket][left], F.lit(_NO_MERGE))

    def _pair_by_pair(self, word: Column) -> Column:
        """Merge the leftmost lowest-rank pair at each step, then look up the two new pairs' ranks.

        Each entry bit-packs the rank of merging with the next entry, its position and its token,
        from high to low bits, so the minimum entry is the next one to merge.
        """
        sentinel_token = F.lit(self.edge)
        position_mask = 0xFF << 24

        def unpack_token(entry: Column) -> Column:
            return entry.bitwiseAND(_NO_MERGE)

        def pack_entry(
            token: Column, next_token: Column, position_bits: Column
        ) -> Column:
            return (
                F.shiftleft(self._rank(token, next_token), 32)
                .bitwiseOR(position_bits)
                .bitwiseOR(token)
            )

        def merge_at(entries: Column, pos: Column) -> Column:
            previous = entries[pos - 2]
            current = entries[pos - 1]
            merged_token = F.shiftright(current, 32)
            updated = F.array(
                pack_entry(
                    unpack_token(previous),
                    merged_token,
                    previous.bitwiseAND(position_mask),
                ),
                pack_entry(
                    merged_token,
                    unpack_token(entries[pos + 1]),
                    current.bitwiseAND(position_mask),
                ),
            )
            return F.concat(
                F.slice(entries, 1, pos - 2),
                updated,
                F.slice(entries, pos + 2, _LONG_WORD_THRESHOLD),
            )

        def merge_next_pair(entries: Column, _: Column) -> Column:
            return let(
                F.array_position(entries, F.array_min(entries)).cast("int"),
                lambda pos: F.when(pos > 1, merge_at(entries, pos)).otherwise(entries),
            )

        def build_initial_entry(token: Column, index: Column) -> Column:
            next_token = F.coalesce(F.get(word, index + 1), sentinel_token)
            return pack_entry(
                token, next_token, F.shiftleft((index + 1).cast("long"), 24)
            )

        # The sentinel has position 0, so it becomes the minimum entry once no merges remain.
        sentinel = F.array(F.lit(_NO_MERGE << 32 | self.edge))
        return F.aggregate(
            F.slice(word, 2, _LONG_WORD_THRESHOLD),
            F.concat(sentinel, F.transform(word, build_initial_entry), sentinel),
            merge_next_pair,
            lambda entries: F.transform(
                F.slice(entries, 2, F.size(entries) - 2), unpack_token
            ),
        )

    def _rank_by_rank(self, word: Column) -> Column:
        """Merge all lowest-rank pairs at each step, so long words need fewer steps.

        This matches `_pair_by_pair` because, in a trained vocabulary, a merge only enables merges
        of a higher rank.
        """

        def build_state(tokens: Column, is_done: bool) -> Column:
            return F.struct(tokens.alias("tokens"), F.lit(is_done).alias("done"))

        def merge_all(tokens: Column, ranks: Column, min_rank: Column) -> Column:
            merge_flags = F.transform(
                ranks, lambda rank: F.when(rank == min_rank, "m").otherwise("k")
            )
            # Actions are k (keep), m (merge) and d (drop). Overlaps resolve left to right: each
            # merge drops the next token, even if that token is also flagged to merge.
            actions = F.split(
                F.regexp_replace(F.array_join(merge_flags, ""), "m.", "md"), ""
            )

            def apply_action(token: Column, action: Column) -> Column:
                return F.when(action == "k", token).when(action == "m", min_rank)

            merged = F.filter(
                F.zip_with(tokens, actions, apply_action),
                lambda token: token.isNotNull(),
            )
            return F.when(min_rank == _NO_MERGE, build_state(tokens, True)).otherwise(
                build_state(merged, False)
            )

        def merge_next_rank(state: Column, _: Column) -> Column:
            tokens = state["tokens"]
            next_state = let(
                F.transform(
                    tokens,
                    lambda token, index: self._rank(token, F.get(tokens, index + 1)),
                ),
                lambda ranks: let(
                    F.array_min(ranks),
                    lambda min_rank: merge_all(tokens, ranks, min_rank),
                ),
            )
            return F.when(state["done"], state).otherwise(next_state)

        return F.aggregate(word, build_state(word, False), merge_next_rank)["tokens"]


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
