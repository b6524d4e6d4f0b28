"""Tests for suffix deduplication against a brute-force sliding-window implementation."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingscope.llm.queries import repeated_bytes
from ratingscope.llm.suffix_dedup import SuffixDedup
from ratingscope.llm.suffix_runs import merge_runs
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    id_order,
    generate_text,
)


def brute_force_dedup(docs, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: id_order(doc[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[doc_id, text] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return [(doc[0], *results[doc]) for doc in docs]


def generate_repetitive_docs():
    rng = random.Random(0)
    ascii_text = generate_text("ascii", 80).encode("ascii", "ignore").decode()
    texts = [
        apply_random_edits(generate_text("family", 150), seed % 6, seed)
        for seed in range(30)
    ]
    texts += [
        f"{generate_text(n, 9)}|{ascii_text[n : 2 * n + 85]}|{generate_text(-n, 9)}"
        for n in range(30)
    ]
    texts += [
        ascii_text[200:300],
        ascii_text[200:300],
        ascii_text[300:399],
        ascii_text[300:399],
    ]
    texts += [
        "a" * 500,
        "a" * 100,
        "ab" * 300,
        "\0" * 130,
        "\0" * 101,
        generate_text("twice", 30) * 2,
    ]
    texts += ["".join(rng.choices(["x" * 35, "y" * 40, "z"], k=25)) for _ in range(10)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS, (None, generate_text("family", 150))]


DOCS = generate_repetitive_docs()


@pytest.mark.parametrize(
    "dedup", [SuffixDedup(100, max_anchor_count=20), SuffixDedup(17)]
)
def test_spans_and_kept_bytes_match_brute_force(spark, dedup):
    rows = dedup.mark(documents(spark, DOCS)).collect()
    actual = Counter(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes) for r in rows
    )
    assert actual == Counter(brute_force_dedup(DOCS, dedup.min_bytes))
    assert {row.spans for row in rows} == {"extra"}


def test_empty_table(spark):
    assert SuffixDedup().mark(documents(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, small_dir):
    docs = list(
        collect_multiset(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    expected = Counter(
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), (_, text) in zip(
            brute_force_dedup(docs, 100), docs
        )
        for num_bytes in [len(text.encode())]
    )
    assert collect_multiset(repeated_bytes(spark, small_dir)) == expected


def lcps(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", min_size=1, max_size=6).map(str.encode)), max_size=7
    )
)
def test_loser_tree_merges_runs_with_correct_lcps(runs):
    runs = [sorted(run) for run in runs]
    front_coded_runs = [
        iter([(lcp, text[lcp:]) for lcp, text in zip(lcps(run), run)]) for run in runs
    ]
    expected = sorted(text for run in runs for text in run)
    run_indices, actual_lcps = merge_runs(front_coded_runs)
    assert [runs[run_index].pop(0) for run_index in run_indices] == expected
    assert actual_lcps == lcps(expected)
