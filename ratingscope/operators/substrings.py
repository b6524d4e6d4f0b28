"""A substring containment join that avoids a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_LENGTHS = (0, 1, 2, 4, 8, 16)


def substring_join(
    texts: DataFrame,
    text_col: str,
    search_terms: DataFrame,
    term_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each row of `texts` once to each row of `search_terms` that its text contains.

    Texts are exploded into character n-grams of a few fixed lengths. A term's join key is its
    longest prefix of one of those lengths, which gives an equi-join with few false positives.
    Each candidate is then verified by matching the full term against the full text. Columns in
    `on` are additional join keys. An empty term matches every text; nulls match nothing.
    """
    lengths = F.array(*map(F.lit, _KEY_LENGTHS))
    key_length = F.array_max(
        F.filter(lengths, lambda length: length <= F.length(term_col))
    )
    keyed_terms = search_terms.withColumn("_key", F.left(term_col, key_length))

    length = F.col("_length")
    last_start = F.when(length == 0, 1).otherwise(F.length(text_col) - length + 1)
    ngrams = (
        texts.withColumn("_length", F.explode(lengths))
        .filter(length <= F.length(text_col))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("_key", F.substring(text_col, F.col("_start"), length))
    )
    is_first_occurrence = F.position(term_col, text_col) == F.col("_start")
    matches = ngrams.join(keyed_terms, ["_key", *on]).filter(is_first_occurrence)
    return matches.drop("_key", "_length", "_start")
