"""Finding credentials with regular expressions that a trigram index keeps off most documents."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.corpus import unnest_row, text_or_empty, nest_row
from ratingscope.llm.expressions import SPANS_TYPE, let, redact, prefix_scan
from ratingscope.llm.trigram_index import build_index, index_slot, search_index
from ratingscope.llm.trigram_query import MATCH_ALL, build_trigram_query
from ratingscope.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A Java pattern whose leftmost non-overlapping matches are secrets of one `kind`.

    A match is dropped if its `group` is shorter than `min_length`. The pattern must not match the
    empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/:@]{6,}@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]+-----END [A-Z ]+-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add `secrets`: (kind, start, end) in code points, ordered by start and then as `rules` are.

    A rule is verified only on the documents that have its mandatory trigrams, and on all of them
    if it has none. `index` may be a stored `build_index(docs)`.

    Null and empty texts have no secrets. Each row is verified on its own text, so null ids, shared
    ids and repeats change nothing. A column named `secrets` is replaced.
    """
    return unnest_row(_scan(docs, rules, index), secrets=F.col("secrets"))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """`docs` with what `find_secrets` finds masked in `text`. Other texts stay, even null ones."""
    return unnest_row(
        _scan(docs, rules, None), text=redact(F.col("row.text"), F.col("secrets"))
    )


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    hits = search_index(
        build_index(docs) if index is None else index, list(queries.values())
    )
    # Stored, the hits have a known size, and the texts are shuffled only if that is too large.
    joined = nest_row(docs, *index_slot()).join(
        materialize(hits, compressed=False), "shard", "left"
    )

    text, found = text_or_empty("row.text"), []
    for number, rule in enumerate(rules):
        matches = text.rlike(rule.pattern)
        if rule in queries:
            bitmap = F.col("candidates")[list(queries).index(rule)]
            matches = (
                F.coalesce(bitmap, F.lit(0)).bitwiseAND(F.col("bit")) != 0
            ) & matches
        found.append(F.when(matches, _find_rule_spans(text, rule, number)))
    by_rule = F.array(*found).cast(
        "array<array<struct<start: int, rule: int, end: int>>>"
    )
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.flatten(F.array_compact(by_rule))),
        lambda span: F.struct(kinds[span["rule"]], span["start"], span["end"]),
    )
    return joined.select("row", secrets.cast(SPANS_TYPE).alias("secrets"))


def _find_rule_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """The rule's spans. A match ends where the matches and the gaps before it add up to."""

    def lengths(group: int) -> Column:
        matched = F.regexp_extract_all(text, F.lit(rule.pattern), group)
        return F.transform(matched, lambda match: F.length(match))

    def spans(sizes: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(sizes))
        steps = F.zip_with(gaps, sizes, lambda gap, size: F.length(gap) + size)
        return F.zip_with(
            prefix_scan(steps, operator.add),
            sizes,
            lambda end, size: F.struct(
                (end - size).alias("start"),
                F.lit(number).alias("rule"),
                end.alias("end"),
            ),
        )

    def if_long_enough(span: Column, length: Column) -> Column:
        return F.when(length >= rule.min_length, span)

    return F.array_compact(
        F.zip_with(let(lengths(0), spans), lengths(rule.group), if_long_enough)
    )
