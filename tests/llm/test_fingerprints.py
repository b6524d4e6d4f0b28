"""Tests for Merkle tree fingerprints: root hash equality and changed paragraph detection."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from ratingscope.llm.fingerprints import (
    find_changed_paragraphs,
    fingerprint,
    tree_similarity,
    build_merkle_tree,
)
from ratingscope.sources.scratch import materialize
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import collect_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text

LINES = [f"{generate_text(n, 6)}. {generate_text(-n, 6)}." for n in range(1, 61)]


def compute_merkle_root(text):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        paragraph_hash = digest(
            "paragraph",
            *(digest("sentence", sentence) for sentence in line.split(". ")),
        )
        sections[-1].append(paragraph_hash)
        if paragraph_hash[0] in "01" or not line.strip(" \t\r"):
            sections.append([])
    return digest(
        "root", *(digest("section", *section) for section in sections if section)
    )


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        "a. b",
        "a\nb",
        "a\n\nb",
        "a\nb\n",
        "a.  b",
        "\n",
        "\n".join(LINES),
        "x\n" * 20_000,
    ]
    docs = [*enumerate(texts), *EDGE_CASE_DOCS]
    result_df = fingerprint(documents(spark, docs))
    assert collect_multiset(result_df, "doc_id", "fingerprint") == Counter(
        (i, compute_merkle_root(text)) for i, text in docs
    )
    assert len({compute_merkle_root(text) for _, text in docs}) == len(
        {text or "" for _, text in docs}
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_detects_changed_paragraphs_and_scores_similarity(spark):
    versions = [
        LINES,
        [*LINES[:7], "inserted", *LINES[7:40], f"{LINES[40]} More.", *LINES[41:]],
        LINES[:30],
        LINES[::-1],
        ["nothing", "in common", "nothing"],
    ]
    versions_df = create_local_dataframe(
        spark, list(enumerate(map("\n".join, versions))), "number int, text string"
    )
    baseline_tree = build_merkle_tree(F.lit("\n".join(LINES)))
    trees_df = materialize(
        fingerprint(materialize(versions_df)).withColumn("before", baseline_tree)
    )
    new, old = F.col("tree"), F.col("before")
    diff_df = trees_df.orderBy("number").select(
        find_changed_paragraphs(new, old),
        find_changed_paragraphs(old, new),
        tree_similarity(new, old),
    )
    added, removed, scores = zip(*diff_df.collect())
    assert added == ([], [7, 41], [], [], [0, 1])
    assert removed == ([], [40], list(range(30, 60)), [], list(range(60)))
    assert (
        1 == scores[0] > scores[1] > 0.9 > scores[2] > 0.6 > scores[4] == 0
        and scores[3] < 1
    )


def test_empty_table(spark):
    assert fingerprint(documents(spark, [])).collect() == []
