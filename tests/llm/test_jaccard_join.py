"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingscope.llm.components import connected_components
from ratingscope.llm.hashing import build_shingle_sets
from ratingscope.llm.jaccard_join import JaccardJoin
from ratingscope.llm.queries import jaccard_components
from ratingscope.llm.token_groups import TokenGroup
from ratingscope.llm.workspace import workspace
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    generate_text,
    get_component_min_ids,
    split_words,
)


def get_shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force_jaccard_clusters(docs, shingle_size, threshold_pct):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in docs]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = get_component_min_ids(ids, edges)
    return [
        (ids[i], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(docs))
    ]


def generate_near_duplicates():
    texts = [
        apply_random_edits(generate_text("family", 120), seed % 5, seed)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text('footer', 30)} {generate_text(seed, seed)}"
        for seed in range(20)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[5 * step : 100 + 5 * step]) for step in range(12)]
    # Boundary cases: 17/20 shared shingles meets the 0.85 threshold; 16/19 falls just below it.
    texts += [generate_text("on the bound", 23), generate_text("on the bound", 20)]
    texts += [
        generate_text("under the bound", 22),
        generate_text("under the bound", 19),
    ]
    texts += [
        "Two\tWORDS\n",
        "two words",
        "two words more",
        "É",
        "é",
        "a " * 50,
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS, (None, generate_text("family", 120))]


DOCS = generate_near_duplicates()
EXPECTED = brute_force_jaccard_clusters(DOCS, 4, 85)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, DOCS)


def test_components_are_exact_when_clusters_span_groups(docs):
    result_df = JaccardJoin(4, 0.85, group_members=6).components(docs)
    assert collect_multiset(result_df) == Counter(row[:3] for row in EXPECTED)


def test_counts_each_link_once(docs):
    result_df = JaccardJoin(4, 0.85, count_links=True, group_members=6).components(docs)
    assert collect_multiset(result_df) == Counter(EXPECTED)


def test_keep_first_deduplicates_by_component_and_preserves_columns(spark):
    text = generate_text("kept", 60)
    duplicates = [(7, text), (7, text), (8, f"{text} end"), (None, text)]
    rows = [*duplicates, (8, "other"), (1, None), (2, "")]
    docs_df = documents(spark, rows)
    deduped_df = JaccardJoin().keep_first(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(7, text), (8, "other"), (1, None), (2, "")]
    )


def test_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, small_dir):
    docs = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(row[:3] for row in brute_force_jaccard_clusters(docs, 4, 85))
    assert collect_multiset(jaccard_components(spark, small_dir)) == expected


def test_connected_components_converge_across_tasks(spark):
    nodes = [
        node_id.to_bytes(16) for node_id in random.Random(1).sample(range(1000), 40)
    ]
    edges = [(i, i + 1) for i in range(14)] + [(20, leaf) for leaf in range(21, 40)]
    edges_df = create_local_dataframe(
        spark, [(nodes[a], nodes[b]) for a, b in edges], "node binary, root binary"
    )
    expected = {
        node: root for node, root in zip(nodes, get_component_min_ids(nodes, edges))
    }
    with workspace(spark) as ws:
        actual = connected_components(ws, edges_df, links_per_task=12).collect()
    assert dict(actual) == {
        node: root for node, root in expected.items() if node != root
    }


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\0", max_size=40), max_size=5), st.integers(1, 4))
def test_hashes_match_only_for_identical_shingles(texts, shingle_size):
    tokens, offsets = build_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    hash_sets = [set(doc_tokens) for doc_tokens in np.split(tokens, offsets[1:-1])]
    assert np.diff(offsets).tolist() == [
        len(get_shingles(text, shingle_size)) for text in texts
    ]
    for a, b in combinations(range(len(texts)), 2):
        shared_shingles = get_shingles(texts[a], shingle_size) & get_shingles(
            texts[b], shingle_size
        )
        assert len(hash_sets[a] & hash_sets[b]) == len(shared_shingles)


def test_prunes_group_when_bound_is_below_threshold(monkeypatch):
    queries = TokenGroup.of([(b"q", 1, np.arange(10))])
    group = TokenGroup.of([(b"a", 1, np.arange(3, 13)), (b"b", 1, np.arange(5, 15))])
    monkeypatch.setattr(TokenGroup, "_overlap", lambda *_: pytest.fail("opened"))
    assert not queries.links(group, Fraction(4, 5)).any()
