"""Validation and filtering of ratings for aggregation and training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.skew import lookup_join
from ratingscope.sources.scratch import materialize

MIN_RATINGS = 20


class NoRatingsError(ValueError):
    """Raised when there are no valid ratings to train on."""


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null id or a null or NaN rating. Keep duplicates and off-scale ratings."""
    return ratings.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
    )


def complete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings that also have a timestamp."""
    return valid_ratings(ratings).filter("rated_at IS NOT NULL")


def require_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings, or raise `NoRatingsError` if there are none."""
    valid = valid_ratings(ratings)
    if valid.isEmpty():
        raise NoRatingsError("No rating has a user, a movie and a number of stars")
    return valid


def filter_sparse(
    ratings: DataFrame,
    min_per_user: int = MIN_RATINGS,
    min_per_movie: int = MIN_RATINGS,
) -> DataFrame:
    """Keep the ratings whose user and movie meet the minimum row counts in the unfiltered input.

    This is a single pass, so the result can still contain users and movies below the minimum.
    Use `filter_k_core` to enforce the minimums on the output.
    """
    filtered = ratings
    for key, min_count in (("movie_id", min_per_movie), ("user_id", min_per_user)):
        frequent_ids = (
            ratings.groupBy(key).count().filter(F.col("count") >= min_count).select(key)
        )
        filtered = lookup_join(
            filtered, frequent_ids, key, "left_semi", sample_from=ratings
        )
    return filtered.select(*ratings.columns)


def filter_k_core(
    ratings: DataFrame,
    min_per_user: int = MIN_RATINGS,
    min_per_movie: int = MIN_RATINGS,
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum count.

    The first pass does most of the filtering, and only its output is materialized. Later passes
    add ids below the minimum to a materialized table, usually small enough to broadcast, until
    convergence. This keeps query plans short and avoids reshuffling or rewriting the ratings.
    """
    min_counts = {"user_id": min_per_user, "movie_id": min_per_movie}
    prefiltered = core = materialize(
        filter_sparse(ratings, min_per_user, min_per_movie)
    )
    dropped_ids = prefiltered.select(*min_counts).limit(0)
    dropped_count = 0
    below_min = " OR ".join(
        f"({key} IS NOT NULL AND count < {n})" for key, n in min_counts.items()
    )
    while True:
        counts = core.groupingSets([[key] for key in min_counts], *min_counts).count()
        dropped_ids = materialize(
            dropped_ids.union(counts.filter(below_min).drop("count")).hint("rebalance")
        )
        dropped_count, previous_count = dropped_ids.count(), dropped_count
        if dropped_count == previous_count:
            return core.select(*ratings.columns)
        core = prefiltered
        for key in min_counts:
            ids = dropped_ids.select(key)
            core = lookup_join(
                core, ids, key, "left_anti", sample_from=prefiltered, stored=True
            )
