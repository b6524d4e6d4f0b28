"""Tests that sequence packing places each token exactly once in a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingscope.llm.configuration_lp import plan_bins, solve_lp_relaxation
from ratingscope.llm.corpus import resolve_tokenizer_path
from ratingscope.llm.packing import assemble_sequences, pack_documents
from ratingscope.llm.tokenization import WordCachingTokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    generate_whitespace_edge_cases,
    documents,
    generate_text,
)

CAPACITY = 128


def get_reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_chunks_cover_documents_and_sequences_without_overlap(spark):
    texts = [generate_text(n, n % 45) for n in range(300)] + [
        " a" * n for n in (126, 127, 128, 255)
    ]
    docs = [*enumerate(texts + ["one frequent length"] * 2500), *EDGE_CASE_DOCS]
    expected = Counter()
    for (doc_id, _), ids in zip(
        docs, get_reference_token_ids("byte_bpe_50k.json", [t or "" for _, t in docs])
    ):
        ids.append(0)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -CAPACITY))):
            start = max(0, end - CAPACITY)
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected[
                doc_id, chunk_index, start, end - start, checksum, *ids[start:end]
            ] += 1

    packed_df = pack_documents(
        documents(spark, docs), resolve_tokenizer_path("byte_bpe_50k.json"), CAPACITY
    )
    rows = sorted(packed_df.collect(), key=lambda row: row.offset)
    sequences = defaultdict(list)
    assert Counter((*row[:5], *row.ids) for row in rows) == expected
    for row in rows:
        assert row.offset == len(sequences[row.sequence_id]) <= CAPACITY - row.length
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / CAPACITY
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_preserves_token_ids(name):
    tokenizer = WordCachingTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for texts in (
        generate_whitespace_edge_cases()[:200],
        generate_whitespace_edge_cases(),
        [""],
    ):
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(name, texts)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11 + 1]), min_size=1, max_size=30
    )
)
def test_bin_plan_satisfies_demand_exactly(demand):
    packed_counts = [0] * len(demand)
    for configuration, num_bins in plan_bins(np.array([0, *demand])).items():
        assert num_bins > 0 and sum(
            length * count for length, count in configuration
        ) <= len(demand)
        for length, count in configuration:
            packed_counts[length - 1] += num_bins * count
    assert packed_counts == demand


def test_lp_is_optimal_where_best_fit_is_suboptimal():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert math.isclose(sum(solve_lp_relaxation(demand).values()), 900)
    assert sum(plan_bins(demand).values()) == 900
