"""Tests that anchor-based PII detection matches a regex baseline and covers additional PII types.

All addresses, numbers and logins in this file are synthetic test data.
"""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingscope.llm.personal_data import (
    build_anchor_automaton,
    expand_anchors,
    find_personal_data,
    redact_personal_data,
)
from ratingscope.llm.queries import personal_data_spans
from tests.helpers import collect_multiset
from tests.llm.corpora import EDGE_CASE_DOCS, documents

AUTOMATON = build_anchor_automaton()


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(digits(text)[::-1])
    )
    return 13 <= len(digits(text)) <= 19 and sum(digits(luhn_digits)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def scan_with_regex(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [*"@.+- ()a_é07", "1.2", ".3.4", "256", "0000", "x@y.z", "+49 30"]
FRAGMENTS += ["4111 1111 1111 1111"]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_common_pii_types_match_regex_baseline(text):
    assert [
        span for span in expand_anchors(text, AUTOMATON) if span[0] in PATTERNS
    ] == scan_with_regex(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 OK",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account number 12-3456-78.", [("account", "12-3456-78")]),
        ("my SSN is 078-05-1120, not ssn 666-05-1120", [("ssn", "078-05-1120")]),
        ("Tel. (030) 555 0123. Hotel 5550123", [("local_phone", "(030) 555 0123")]),
        ("ftp://me:pw@host/ and https://example.org/@me", [("login", "me:pw")]),
        ("at 2001:db8::8a2e:7334, std::face", [("ipv6", "2001:db8::8a2e:7334")]),
        ("lives at 12 Old Mill Road. A Long Road", [("street", "12 Old Mill Road")]),
    ],
)
def test_detects_pii_by_context_keyword_and_format(text, expected):
    assert [
        (pii_type, text[start:end])
        for pii_type, start, end in expand_anchors(text, AUTOMATON)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", ":", "tel ", " Road", "iban 1 "]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert len(expand_anchors(unit * 20_000, AUTOMATON)) == (
        5000 if unit == "1." else 0
    )


def test_detection_and_redaction_handle_edge_cases(spark):
    docs_df = documents(
        spark, [(1, "\U0001f600 a@10.0.0.1 or +1 555 0100 200"), *EDGE_CASE_DOCS]
    )
    spans = Counter(
        tuple(map(tuple, r.personal_data))
        for r in find_personal_data(docs_df).collect()
    )
    assert spans == {
        (("email", 2, 12), ("ip", 4, 12), ("phone", 16, 31)): 1,
        (): len(EDGE_CASE_DOCS),
    }
    expected_redacted = [(1, "\U0001f600 [REDACTED] or [REDACTED]"), *EDGE_CASE_DOCS]
    assert collect_multiset(redact_personal_data(docs_df), "doc_id", "text") == Counter(
        expected_redacted
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, medium_dir):
    texts = dict(
        list(
            collect_multiset(
                spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
            )
        )
    )
    for row in personal_data_spans(spark, medium_dir).collect():
        spans = scan_with_regex(texts.pop(row.doc_id))
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert row.spans.startswith(serialized_spans)
    assert not texts
