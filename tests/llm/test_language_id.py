"""Tests for GRU language identification: accuracy, filtering and gradient correctness."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingscope.llm import byte_gru
from ratingscope.llm.corpus import read_documents
from ratingscope.llm.language_id import TrainingSettings, fit_language_model
from ratingscope.llm.queries import document_languages
from tests.helpers import collect_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text

LATIN_TO_GREEK = str.maketrans("abcdefghiklmnoprstuw", "αβγδεφηθικλμνοπρστυω")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 40).translate(LATIN_TO_GREEK if n % 2 else {})
        for n in range(40)
    ] + ["12 34", None]
    lang = F.when(F.col("doc_id") >= 40, "digits").when(
        F.col("doc_id") % 2 == 1, "greek"
    )
    train_df = documents(spark, [*enumerate(texts), (None, "unlabelled")])
    train_df = train_df.withColumn("lang", lang.when(F.col("doc_id") >= 0, "latin"))
    return fit_language_model(train_df, TrainingSettings(max_per_language=10, steps=30))


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_documents(spark, medium_dir).select("doc_id", "lang").collect())
    rows = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_identify_handles_edge_cases_and_uses_full_text(spark, model):
    mostly_greek = generate_text("start", 500) + generate_text("rest", 1500).translate(
        LATIN_TO_GREEK
    )
    docs = [(1, mostly_greek), (2, "1984 ?!"), *EDGE_CASE_DOCS]
    rows = model.identify(documents(spark, docs)).collect()
    assert model.languages == ("greek", "latin") and len(rows) == len(docs)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == (
            "greek" if row.doc_id == 1 else "latin" if has_letter else "und"
        )
        assert (
            row.score > 0.5 if has_letter else row.score == 0
        ) and row.verdict == "extra"


def test_filters_out_unrecognised_and_excluded_languages(spark, model):
    texts = (
        generate_text(1, 9),
        generate_text(2, 9).translate(LATIN_TO_GREEK),
        "?",
        None,
    )
    docs_df = documents(spark, list(enumerate(texts, start=1)))
    assert set(collect_multiset(model.keep_recognised(docs_df), "doc_id")) == {
        (1,),
        (2,),
    }
    assert set(
        collect_multiset(model.keep_recognised(docs_df, wanted=["greek"]), "doc_id")
    ) == {(2,)}


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "words"), (2, "")])
    untrained_model = fit_language_model(empty_df.withColumn("lang", F.lit("en")))
    assert untrained_model.identify(empty_df).collect() == []
    assert collect_multiset(
        untrained_model.identify(docs_df), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert collect_multiset(untrained_model.keep_recognised(docs_df), "doc_id") == {
        (1,): 1
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_gru.ByteGru(
        *(w.astype(float) for w in byte_gru.ByteGru.random(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 2))
    labels = np.array([2, 0])
    windows[4:, 1] = byte_gru.PAD

    def compute_loss():
        return -np.log(network.label(windows)[:, labels, [0, 1]])[
            windows != byte_gru.PAD
        ].mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        delta = 1e-6 * rng.normal(size=weights.shape) * (weights != 0)
        baseline_loss = compute_loss()
        weights += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
