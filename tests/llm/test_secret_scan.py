"""Tests that trigram-indexed secret scanning matches a full scan.

All keys, tokens and passwords in this file are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingscope.llm.queries import secret_spans
from ratingscope.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    find_secrets,
    redact_secrets,
)
from ratingscope.llm.trigram_index import build_index, search_index
from ratingscope.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.helpers import collect_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_DOCS, documents

FRAGMENTS = [
    *"=: \"'éK\U0001f600",
    "ToKeN",
    "secret=",
    "api_key",
    "APIKEY",
    "passwd",
    "AKIA",
]
FRAGMENTS += ["0123abcd", "ABCDEFG", "xyz/+"]
SAMPLE_SECRETS = [
    "ghp_" + "Z" * 36,
    "xoxb-" + "Z" * 12,
    f"eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 20}",
    "db://user:invented@host",
    "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
]


def full_scan(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return tuple(
        (rules[rule_index].kind, start, end) for start, rule_index, end in matches
    )


def test_spans_match_full_scan(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(600)]
    docs = [*enumerate(texts + SAMPLE_SECRETS, start=-70), *EDGE_CASE_DOCS]
    docs += [
        (None, SAMPLE_SECRETS[0]),
        (9006, SAMPLE_SECRETS[1]),
        (700, f"é {'f' * 16}" * 5000),
    ]
    docs += [
        (701, "AKIA" + "Z" * 13),
        (702, "AKIA" + "Z" * 14),
        (703, "token=secret: " + "z" * 12),
    ]
    result_df = find_secrets(documents(spark, docs))
    spans = Counter(
        (row.doc_id, tuple(map(tuple, row.secrets))) for row in result_df.collect()
    )
    assert spans == Counter((doc_id, full_scan(text)) for doc_id, text in docs)
    assert {span[0] for _, doc_spans in spans for span in doc_spans} == {
        rule.kind for rule in RULES
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_redaction_merges_overlapping_secrets(spark):
    docs = [
        (1, f"token={'a1' * 10}_Z é {'b2' * 8}"),
        (2, "a token = none"),
        (3, None),
        (4, ""),
    ]
    expected = [(1, "[REDACTED] é [REDACTED]"), *docs[1:]]
    assert collect_multiset(
        redact_secrets(documents(spark, docs)), "doc_id", "text"
    ) == Counter(expected)


def test_empty_table_and_rules_without_trigrams(spark):
    assert find_secrets(documents(spark, []), GENERIC_RULES[2:]).collect() == []


def test_search_intersects_posting_lists(spark):
    index = build_index(
        documents(spark, [(0, "ABCD"), (1, "abc"), (2, "bcd abc"), (65, "abcd")])
    )
    assert dict(search_index(index, [build_trigram_query("abcd")]).collect()) == {
        0: [0b101],
        1: [0b10],
    }


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("ab[cd]", AnyOf(("abc", "abd"))),
        ("(abc|x)y", MATCH_ALL),
        ("(abc)*", MATCH_ALL),
        ("[0-9a-f]{16,}", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", "."]),
    lambda inner: st.tuples(inner, inner).map("".join)
    | st.tuples(inner, inner).map(lambda pair: "(%s|%s)" % pair)
    | st.tuples(inner, st.sampled_from([*"?*+", "{2}", "{2,4}"])).map(
        lambda p: "(%s)%s" % p
    ),
    max_leaves=6,
)


@settings(deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB"))
    assert matches_query(text, build_trigram_query(pattern))


def test_query_on_sample_corpus(spark, medium_dir):
    texts = dict(
        list(
            collect_multiset(
                spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
            )
        )
    )
    for row in secret_spans(spark, medium_dir).collect():
        spans = full_scan(texts.pop(row.doc_id), GENERIC_RULES)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in GENERIC_RULES]
        assert list(row[1:5]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
    assert not texts
