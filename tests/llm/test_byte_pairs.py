"""Test that byte-pair encoding matches tiktoken and decoding restores the original text."""

import hashlib
import random
import string
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ratingscope.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from ratingscope.llm.corpus import resolve_tokenizer_path
from ratingscope.llm.queries import byte_pair_round_trip
from tests.helpers import collect_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, generate_whitespace_edge_cases, documents

LONG_WORDS = [
    "a" * 30_001,
    " " * 500 + "=" * 333 + "ab" * 200,
    *(
        "".join(random.Random(n).choices(string.ascii_letters, k=n))
        for n in (62, 63, 64, 700)
    ),
]
DOCS = [*enumerate(generate_whitespace_edge_cases() + LONG_WORDS), *EDGE_CASE_DOCS]


def build_reference_encoding(codec):
    ranks = {piece: rank for rank, piece in enumerate(codec.pieces)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name, common_bytes",
    [("byte_bpe_50k.tiktoken", 1000), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, common_bytes):
    codec = BytePairCodec.from_rank_file(resolve_tokenizer_path(name))
    encoded = codec.encode(
        documents(spark, DOCS), block_bytes=20_000, common_bytes=common_bytes
    )
    rows = encoded.withColumn("decoded", codec.decode("ids")).collect()
    encode = build_reference_encoding(codec).encode_ordinary
    expected = Counter(
        (i, tuple(encode(text or "")), (text or "").encode()) for i, text in DOCS
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in rows) == expected
    )


def test_handles_empty_table_and_unknown_token_ids(spark):
    codec = BytePairCodec(tuple(bytes([byte]) for byte in range(256)))
    assert codec.encode(documents(spark, [])).collect() == []
    assert (
        spark.range(1).select(codec.decode(F.lit([97, 256, None, 255]))).first()[0]
        == b"a\xff"
    )


def test_round_trip_query_matches_reference_on_sample_corpus(spark, small_dir):
    encoding = build_reference_encoding(
        BytePairCodec.from_rank_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    expected = Counter()
    for doc_id, text in collect_multiset(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    ):
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())
        )
        expected[doc_id, len(token_ids), *digests] += 1
    assert collect_multiset(byte_pair_round_trip(spark, small_dir)) == expected
