"""Data quality checks that count violations in the dataset before training."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.ratings import is_number, is_on_rating_scale
from ratingscope.functions.titles import extract_trailing_year
from ratingscope.operators.cleaning import MIN_RATINGS

_UNKNOWN_MOVIE = "movie_id IS NOT NULL AND movies IS NULL"

# Maps each check name to a SQL aggregate over the per-movie counters.
_CHECKS = {
    "ratings_incomplete": "sum(ratings_incomplete)",
    "ratings_off_scale": "sum(off_scale)",
    "ratings_repeated": "sum(repeated)",
    "ratings_unknown_movie": f"sum(ratings) FILTER (WHERE {_UNKNOWN_MOVIE})",
    f"users_under_{MIN_RATINGS}": "sum(light_users)",
    "tags_incomplete": "sum(tags_incomplete)",
    "tags_unknown_movie": f"sum(tags) FILTER (WHERE {_UNKNOWN_MOVIE})",
    "movies_unused": "sum(movies) FILTER (WHERE ratings IS NULL AND tags IS NULL)",
    "movies_without_year": "sum(undated)",
    "movies_without_link": "sum(movies) FILTER (WHERE links IS NULL)",
    "links_incomplete": "sum(links_incomplete)",
    "links_unknown_movie": "sum(links) FILTER (WHERE movies IS NULL)",
}


def audit_dataset(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Return `check_name` and `violations` for every check, including those with no violations.

    Each table is scanned once and aggregated into per-movie counters. Cross-table checks then
    compare counters within a single row, which avoids joining any fact table.
    """
    counters = [
        _rating_counters(ratings),
        _aggregate_by_movie(
            tags, tags=F.count("*"), tags_incomplete=F.count_if(_has_null(tags))
        ),
        _aggregate_by_movie(
            movies,
            movies=F.count("*"),
            undated=F.count_if(extract_trailing_year("title").isNull()),
        ),
        _aggregate_by_movie(
            links, links=F.count("*"), links_incomplete=F.count_if(_has_null(links))
        ),
    ]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counters)
    sums = {name: F.sum(name) for name in unioned.columns if name != "movie_id"}
    totals = _aggregate_by_movie(unioned, **sums).selectExpr(
        *(f"coalesce({agg_expr}, 0) AS {name}" for name, agg_expr in _CHECKS.items())
    )
    return totals.unpivot([], list(_CHECKS), "check_name", "violations")


def _rating_counters(ratings: DataFrame) -> DataFrame:
    """Return per-movie counters, plus a null-`movie_id` row per user with too few rated movies."""
    rating = F.col("rating")
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("rows"),
        F.count_if(_has_null(ratings) | F.isnan(rating)).alias("incomplete"),
        F.count_if(is_number(rating) & ~is_on_rating_scale(rating)).alias("off_scale"),
    )
    has_both_ids = F.col("whole")
    counts = (
        pairs.withColumn(
            "whole", F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL")
        )
        .groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id")
        .agg(
            (F.grouping("movie_id") == 0).alias("per_movie"),
            F.count_if(has_both_ids).alias("partners"),
            F.sum("rows").alias("ratings"),
            F.sum("incomplete").alias("ratings_incomplete"),
            F.sum("off_scale").alias("off_scale"),
            F.sum(F.when(has_both_ids, F.col("rows") - 1)).alias("repeated"),
        )
    )
    is_sparse_user = F.col("user_id").isNotNull() & (F.col("partners") < MIN_RATINGS)
    movie_counters = ("ratings", "ratings_incomplete", "off_scale", "repeated")
    return counts.filter(F.col("per_movie") | is_sparse_user).select(
        "movie_id",
        is_sparse_user.cast("bigint").alias("light_users"),
        *(
            F.when(F.col("per_movie"), F.col(name)).alias(name)
            for name in movie_counters
        ),
    )


def _aggregate_by_movie(df: DataFrame, **counters: Column) -> DataFrame:
    return df.groupBy("movie_id").agg(
        *(expr.alias(name) for name, expr in counters.items())
    )


def _has_null(df: DataFrame) -> Column:
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in df.columns))
