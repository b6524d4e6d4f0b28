"""Count-based, weighted and cold-start movie popularity rankings. All expect cleaned ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.catalogue import with_metadata
from ratingscope.operators.ranking import Order, add_row_numbers, top_n_rows


def popularity_order() -> Order:
    """Return sort keys for descending `pop_score`, nulls last, with ties broken by movie id."""
    return [F.desc_nulls_last("pop_score"), "movie_id"]


def compute_pop_scores(ratings: DataFrame) -> DataFrame:
    """Return each rated movie's rating count as `pop_score`."""
    return ratings.groupBy("movie_id").agg(F.count("*").alias("pop_score"))


def get_most_popular(scores: DataFrame, n: int) -> DataFrame:
    """Return the top `n` movies by `pop_score`, with their `rank`."""
    return top_n_rows(scores, popularity_order(), n)


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Compute `rating_count`, `rating_sum` and `avg_rating` for each rated movie."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("avg_rating"),
    )


def rank_by_weighted_popularity(ratings: DataFrame, min_count: int = 50) -> DataFrame:
    """Rank movies with at least `min_count` ratings by `popularity_score` (count * mean rating)."""
    eligible = aggregate_ratings(ratings).filter(F.col("rating_count") >= min_count)
    scored = eligible.select(
        "movie_id",
        "rating_count",
        "avg_rating",
        F.col("rating_sum").alias("popularity_score"),
    )
    return add_row_numbers(scored, [F.desc("popularity_score"), "movie_id"])


def build_cold_start_list(
    ratings: DataFrame,
    movies: DataFrame,
    min_count: int = 100,
    min_avg: float = 3.5,
    n: int = 100,
) -> DataFrame:
    """Return the `n` most rated catalogue movies that meet both thresholds, for new users."""
    eligible = aggregate_ratings(ratings).filter(
        (F.col("rating_count") >= min_count) & (F.col("avg_rating") >= min_avg)
    )
    enriched = with_metadata(eligible, movies, ("title", "genres"), "inner")
    ranked = top_n_rows(enriched, [F.desc("rating_count"), "movie_id"], n)
    return ranked.select(
        "rank", "movie_id", "rating_count", "avg_rating", "title", "genres"
    )
