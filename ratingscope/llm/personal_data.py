"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and context
keywords. A small parser then expands each anchor to a full span and validates the match.
"""

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm import anchor_parsers as parsers
from ratingscope.llm.corpus import unnest_row, text_or_empty, nest_row
from ratingscope.llm.expressions import SPANS_TYPE, redact
from ratingscope.shipping import ship_package


def _case_variants(*words: str) -> list[str]:
    return [
        case_fn(word)
        for word in words
        for case_fn in (str, str.capitalize, str.title, str.upper)
    ]


# Maps each kind to its (parser, anchors). Entry order determines the output order of spans.
DETECTORS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip, [f"{digit}." for digit in string.digits]),
    "card": (parsers.card, list(string.digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in string.digits]),
    "local_phone": (
        parsers.local_phone,
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
    ),
    "account": (parsers.account, _case_variants("account", "acct")),
    "iban": (parsers.iban, _case_variants("iban")),
    "ssn": (parsers.ssn, _case_variants("ssn", "social security")),
    "login": (parsers.login, _case_variants("http://", "https://", "ftp://", "ssh://")),
    "ipv6": (parsers.ipv6, ["::"]),
    "street": (
        parsers.street,
        [" Street", " Avenue", " Road", " Boulevard", " Lane", " Drive"],
    ),
}
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `personal_data`: (kind, start, end) spans in code points, ordered by kind, then start.

    Spans of the same kind are leftmost and non-overlapping, and substrings of a candidate that
    fails validation are not retried. Spans of different kinds may overlap. Requires no shuffle.

    Null and empty texts have no spans. Rows are processed independently, so ids and duplicates do
    not affect the result. An existing `personal_data` column is overwritten.
    """
    return unnest_row(_scan(docs), personal_data=F.col("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Mask all personal data in `text`. Texts with no matches, including nulls, are unchanged."""
    return unnest_row(_scan(docs), text=redact(F.col("row.text"), F.col("spans")))


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its (length, kind, parser)."""
    automaton = ahocorasick.Automaton()
    for kind, (parse, anchors) in DETECTORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), kind, parse))
    automaton.make_automaton()
    return automaton


def expand_anchors(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return the personal data spans in `text`. Runs in linear time."""
    spans, consumed = [], dict.fromkeys(DETECTORS, 0)
    for last_index, (length, kind, parse) in automaton.iter(text):
        anchor_start = last_index + 1 - length
        min_start = consumed[kind]
        if anchor_start >= min_start and (
            parsed := parse(text, anchor_start, last_index + 1, min_start)
        ):
            start, consumed[kind], is_valid = parsed
            if is_valid:
                spans.append((kind, start, consumed[kind]))
    return [span for kind in DETECTORS for span in spans if span[0] == kind]


def _scan(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    detect_udf = F.arrow_udf(_detect_spans, SPANS_TYPE)
    return nest_row(docs, detect_udf(F.make_valid_utf8(text_or_empty())).alias("spans"))


def _detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automaton = build_anchor_automaton()
    for texts in batches:
        yield pa.array(
            [expand_anchors(text.as_py(), automaton) for text in texts], _SPANS_TYPE
        )
