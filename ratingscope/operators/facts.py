"""Fact tables for exploratory analysis: user-movie pairs that were both rated and tagged.

Both inputs are reduced to one row per pair before joining, so duplicate ratings and heavily tagged
pairs cause no join fan-out. In this module, `movies` is the output of `parse_movies`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.catalogue import with_metadata
from ratingscope.operators.cleaning import valid_ratings
from ratingscope.operators.popularity import aggregate_ratings
from ratingscope.operators.skew import lookup_join

_USER_MOVIE_KEY = ["user_id", "movie_id"]
_MOVIE_COLUMNS = ("clean_title", "release_year", "genre_list")


def tagged_pairs(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the highest valid `rating` for each user-movie pair that has a tag row."""
    return _max_rating_per_pair(ratings).join(
        tags.select(*_USER_MOVIE_KEY).distinct(), _USER_MOVIE_KEY
    )


def with_movie_columns(
    df: DataFrame, movies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner-join `columns` from `movies` onto `df`, handling skew on `movie_id`."""
    joined = lookup_join(df, movies.select("movie_id", *columns), "movie_id")
    return joined.select(*df.columns, *columns)


def build_facts_with_year(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `release_year` to the pairs, keeping only movies with a well-formed title."""
    return with_movie_columns(pairs, movies, ["release_year"])


def build_tagged_ratings(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build the full fact table: rating, movie attributes and a sorted, deduplicated `tag_list`."""
    tag_lists = tags.groupBy(*_USER_MOVIE_KEY).agg(
        F.sort_array(F.collect_set("tag_text")).alias("tag_list")
    )
    pairs = _max_rating_per_pair(ratings).join(tag_lists, _USER_MOVIE_KEY)
    facts = with_movie_columns(pairs, movies, _MOVIE_COLUMNS)
    return facts.select(*_USER_MOVIE_KEY, "rating", *_MOVIE_COLUMNS, "tag_list")


def rated_tag_applications(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Inner-join each tag row to its user-movie pair's rating and the movie's attributes."""
    rated_tags = lookup_join(
        tags.select(*_USER_MOVIE_KEY, "tag_text"),
        _max_rating_per_pair(ratings),
        _USER_MOVIE_KEY,
    )
    return with_movie_columns(rated_tags, movies, _MOVIE_COLUMNS)


def fact_tags(facts: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per fact and distinct non-null `tag_text`, without building tag arrays."""
    distinct_tags = (
        tags.filter("tag_text IS NOT NULL")
        .select(*_USER_MOVIE_KEY, "tag_text")
        .distinct()
    )
    return lookup_join(
        distinct_tags,
        facts.select(*_USER_MOVIE_KEY, "rating"),
        _USER_MOVIE_KEY,
        sample_from=tags,
    )


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each movie's attributes and the count, sum and mean of its `ratings`.

    Pass the tagged pairs for fact statistics, or all valid ratings for overall statistics. The
    result has one row per movie and is the basis for every breakdown by movie attribute.
    """
    return with_metadata(aggregate_ratings(ratings), movies, _MOVIE_COLUMNS, "inner")


def _max_rating_per_pair(ratings: DataFrame) -> DataFrame:
    return (
        valid_ratings(ratings)
        .groupBy(*_USER_MOVIE_KEY)
        .agg(F.max("rating").alias("rating"))
    )
