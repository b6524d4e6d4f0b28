"""Movie catalogue metadata joins, filters and menu options."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.genres import GenreFilterMode, genre_list
from ratingscope.functions.text import is_blank, split_trimmed
from ratingscope.functions.titles import (
    clean_title,
    extract_trailing_year,
    first_year,
    is_in_year_range,
)
from ratingscope.operators.limits import SizeThresholds
from ratingscope.operators.skew import lookup_join
from ratingscope.schemas import METADATA_COLUMNS, TEXT
from ratingscope.sources.scratch import materialize
from ratingscope.sources.sizes import estimate_memory_bytes, will_broadcast


def movies_meta(movies: DataFrame) -> DataFrame:
    """Return the catalogue with `release_year` parsed from each title's end, or null if absent."""
    return movies.select(
        "movie_id",
        "title",
        "genres",
        extract_trailing_year("title").alias("release_year"),
    )


def parse_movies(movies: DataFrame) -> DataFrame:
    """Parse movies titled `Name (year)` into `clean_title`, `release_year` and `genre_list`.

    Movies whose title has a different format or a blank name are dropped.
    """
    parsed = movies.select(
        "movie_id",
        clean_title("title").alias("clean_title"),
        first_year("title").alias("release_year"),
        genre_list("genres").alias("genre_list"),
    )
    return parsed.filter(~is_blank("clean_title"))


def with_metadata(
    df: DataFrame,
    metadata: DataFrame,
    columns: Sequence[str] = METADATA_COLUMNS,
    how: str = "left",
) -> DataFrame:
    """Join `columns` from `metadata` on `movie_id`; by default, unmatched movies get nulls.

    A string id matches only the exact decimal form of a numeric id, so `017` does not match 17.
    Use `enrich_lists_with_metadata` if `df` may be heavily skewed on `movie_id`.
    """
    join_key = _movie_join_key(df, metadata)
    lookup = metadata.select(join_key.alias("_listed_id"), *columns)
    return df.join(lookup, join_key == F.col("_listed_id"), how).select(
        *df.columns, *columns
    )


def enrich_lists_with_metadata(
    lists: DataFrame,
    metadata: DataFrame,
    columns: Sequence[str] = METADATA_COLUMNS,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Join metadata like `with_metadata`, handling `movie_id` skew in user or request lists.

    The catalogue is far smaller than the lists, so it is broadcast if its estimated size allows.
    Otherwise the lists are materialized and their hot keys are salted.
    In both cases, partitions already sorted by the `sorted_by` columns stay sorted.
    """
    metadata, threshold = (
        metadata.select("movie_id", *columns),
        SizeThresholds.of(metadata.sparkSession).broadcast_bytes,
    )
    if will_broadcast(metadata) or estimate_memory_bytes(metadata) < threshold:
        return with_metadata(lists, F.broadcast(metadata), columns)
    join_key = _movie_join_key(lists, metadata).alias("_listed_id")
    materialized = materialize(lists).select("*", join_key)
    lookup = metadata.select(join_key, *columns)
    enriched = lookup_join(materialized, lookup, "_listed_id", "left").select(
        *lists.columns, *columns
    )
    return enriched.sortWithinPartitions(*sorted_by) if sorted_by else enriched


def filter_genres(
    movies: DataFrame,
    genre_terms: str | None,
    rule: GenreFilterMode = GenreFilterMode.CATALOGUE,
    match: Literal["substring", "token"] = "substring",
) -> DataFrame:
    """Keep the rows whose `genres` contain any of the comma-separated terms.

    With `match="token"` a term must match a whole genre, so `Noir` does not match `Film-Noir`.
    """
    if match not in ("substring", "token"):
        raise ValueError(f"Genres are matched by substring or by token, not by {match}")
    genre_filter = rule.parse(F.lit(genre_terms or ""))
    return movies.filter(
        rule.passes(F.col("genres"), genre_filter, whole=match == "token")
    )


def filter_years(
    movies: DataFrame, year_from: int | None = None, year_to: int | None = None
) -> DataFrame:
    """Keep the rows whose `release_year` is within the optional, inclusive bounds."""
    return movies.filter(
        is_in_year_range(F.col("release_year"), F.lit(year_from), F.lit(year_to))
    )


def search_titles(
    movies: DataFrame, text: str | None, regex: bool = False
) -> DataFrame:
    """Keep the rows whose title matches `text` as a substring or regex, ignoring case."""
    if not text:
        return movies
    title = F.coalesce("title", F.lit(""))
    is_match = (
        title.rlike(f"(?iu){text}")
        if regex
        else F.lower(title).contains(F.lower(F.lit(text)))
    )
    return movies.filter(is_match)


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Return each distinct `genre` in the catalogue, splitting on pipes and commas."""
    return movies.select(
        F.explode(split_trimmed("genres", "[|,]")).alias("genre")
    ).distinct()


def genre_menu(vocabulary: DataFrame) -> DataFrame:
    """Group case variants into `spellings` and rank genres by name, with "no genre" last."""
    name = F.col("name")
    groups = vocabulary.groupBy(F.lower("genre").alias("name")).agg(
        F.min("genre").alias("genre"),
        F.sort_array(F.collect_set("genre")).alias("spellings"),
    )
    ordinal = F.row_number().over(Window.orderBy(name.contains("no genre"), name))
    return groups.select("genre", ordinal.alias("ordinal"), "spellings")


def year_range(metadata: DataFrame) -> DataFrame:
    """Return one row with `min_year`, `max_year` and a sorted `year_list` of four-digit years."""
    return metadata.agg(
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
        F.sort_array(F.collect_set("release_year")).alias("year_list"),
    )


def _movie_join_key(*dfs: DataFrame) -> Column:
    """Return the `movie_id` join key, cast to string if it is a string in any input."""
    has_string_id = TEXT in (df.schema["movie_id"].dataType for df in dfs)
    return F.col("movie_id").cast(TEXT) if has_string_id else F.col("movie_id")
