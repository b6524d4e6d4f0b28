"""Synthetic documents and brute-force reference helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.sources.scratch import materialize
from ratingscope.sources.tables import create_local_dataframe

Doc = tuple[int | None, str | None]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc_key tree fingerprint secrets personal_data spans shard bit score lang_pred verdict "
    "cut excerpts passages kept_bytes length ids words component_id node content"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words that are very unlikely to repeat across seeds."""
    rng = random.Random(str(seed))
    letters = "abcdefghiklmnoprstuwéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply random word substitutions, deletions and insertions to `text`."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = generate_text(rng.random(), 1)
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def generate_whitespace_edge_cases() -> list[str]:
    """Generate short random strings with many of the characters that tokenizers split on."""
    rng = random.Random(0)
    whitespace = [*"     \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u200b\u3000\ufeff"]
    fragments = [
        *"aZé7²!'\0語\U0001f600",
        "'s",
        "'LL",
        "the",
        "e\u0301",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(whitespace + fragments, k=rng.randrange(25)))
        for _ in range(400)
    ]


EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "\0 nul, \U0001f600 emoji\u00a0and\u2003wide\u3000spaces"),
    (None, generate_text("no id", 70)),
    (None, generate_text("no id either", 70)),
    (None, None),
    (9005, generate_text("repeated row", 70)),
    (9005, generate_text("repeated row", 70)),
    (9006, generate_text("shared id", 70)),
    (9006, generate_text("shared id too", 70)),
    (-(2**63), generate_text("lowest id", 3)),
    (2**63 - 1, generate_text("very long", 40_000)),
]


def documents(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Materialize `docs` as a multi-file table with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, docs, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` to `df` and materialize it as multiple files."""
    return materialize(
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))).repartition(
            3
        )
    )


def id_order(row_id: int | None) -> tuple[bool, int]:
    """Return a sort key that puts null ids last."""
    return row_id is None, row_id or 0


def split_words(text: str | None) -> list[bytes]:
    """Split `text` on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def get_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each row's connected component. `edges` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min((ids[row] for row in component), key=id_order) for component in components
    ]
