"""Analytics dashboard metrics. All expect cleaned ratings and are computed without sampling."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.genres import NO_GENRES
from ratingscope.functions.text import split_trimmed
from ratingscope.functions.times import epoch_seconds_to_date
from ratingscope.functions.titles import display_title
from ratingscope.operators.catalogue import with_metadata
from ratingscope.operators.ranking import top_n_rows
from ratingscope.sources.scratch import materialize

# Timestamps further from the epoch than this (about 292 years) are invalid, e.g. milliseconds.
MAX_EPOCH_SECONDS = 9_223_372_036


@dataclass(frozen=True)
class RatingAggregates:
    """Rating count `n` and `rating_sum` by movie, by user, by rating value and by month."""

    by_movie: DataFrame
    by_user: DataFrame
    by_stars: DataFrame
    by_month: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> Self:
        """Compute and materialize all four aggregates in a single scan of the ratings."""
        is_valid_time = F.col("rated_at").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
        month = F.when(
            is_valid_time, F.trunc(epoch_seconds_to_date(F.col("rated_at")), "month")
        )
        keys = ("movie_id", "user_id", "stars", "month")
        aggregates = materialize(
            ratings.withColumns({"stars": F.col("rating"), "month": month})
            .groupingSets([[key] for key in keys], *keys)
            .agg(F.count("*").alias("n"), F.sum("rating").alias("rating_sum"))
        )
        return cls(
            *(
                aggregates.filter(F.isnotnull(key)).select(key, "n", "rating_sum")
                for key in keys
            )
        )


def dataset_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with catalogue size, rating, user and rated movie counts, and mean rating."""
    summary = ratings.agg(
        F.count("*").alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("rated_movies"),
        F.avg("rating").alias("avg_rating"),
    )
    return summary.select(
        movies.agg(F.count("*")).scalar().alias("catalogue_movies"), "*"
    )


def rating_distribution(aggregates: RatingAggregates) -> DataFrame:
    """Return the rating count `n` for each `stars` value, with an ascending `rank`."""
    return _rank_ascending(aggregates.by_stars.select("stars", "n"), "stars")


def most_rated_movies(
    aggregates: RatingAggregates, movies: DataFrame, n: int = 20
) -> DataFrame:
    """Return the `n` most rated movies with display titles, breaking ties by higher mean rating."""
    means = aggregates.by_movie.withColumn(
        "avg_rating", F.col("rating_sum") / F.col("n")
    )
    ranked = top_n_rows(means, [F.desc("n"), F.desc("avg_rating"), "movie_id"], n)
    enriched = with_metadata(ranked, movies, ["title"])
    title = display_title(F.col("title"), F.col("movie_id")).alias("title")
    return enriched.select("rank", "movie_id", title, "n", "avg_rating")


def most_active_users(aggregates: RatingAggregates, n: int = 20) -> DataFrame:
    """Return the `n` users with the most ratings."""
    return top_n_rows(aggregates.by_user, [F.desc("n"), "user_id"], n).select(
        "rank", "user_id", "n"
    )


def monthly_activity(aggregates: RatingAggregates, num_months: int = 24) -> DataFrame:
    """Return rating counts per UTC `month` for the latest months with ratings, oldest first."""
    latest = aggregates.by_month.orderBy(F.desc("month")).limit(num_months)
    month = F.substring(F.col("month").cast("string"), 1, 7).alias("month")
    return _rank_ascending(latest.select(month, "n"), "month")


def catalogue_genre_counts(movies: DataFrame, n: int = 15) -> DataFrame:
    """Return the catalogue's `n` most frequent genres, excluding the `NO_GENRES` placeholder."""
    genres = movies.select(F.explode(split_trimmed("genres", r"\|")).alias("genre"))
    counts = (
        genres.filter(F.col("genre") != NO_GENRES)
        .groupBy("genre")
        .agg(F.count("*").alias("n"))
    )
    return top_n_rows(counts, [F.desc("n"), "genre"], n)


def movies_by_year(
    metadata: DataFrame, min_year: int = 1900, max_year: int = 2030
) -> DataFrame:
    """Return the catalogue's movie count `n` per release year within the inclusive bounds."""
    in_range = metadata.filter(F.col("release_year").between(min_year, max_year))
    counts = in_range.groupBy("release_year").agg(F.count("*").alias("n"))
    return _rank_ascending(counts, "release_year")


def build_dashboard(ratings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the dashboard in long format: `section`, `ordinal`, `label`, `n` and `avg_rating`."""
    aggregates = RatingAggregates.of(ratings)
    sections = [
        _format_section("totals", _build_totals(aggregates, metadata), "label"),
        _format_section("top_genres", catalogue_genre_counts(metadata), "genre"),
        _format_section(
            "rating_distribution", rating_distribution(aggregates), "stars"
        ),
        _format_section("movies_by_year", movies_by_year(metadata), "release_year"),
        _format_section("top_movies", most_rated_movies(aggregates, metadata), "title"),
        _format_section("top_users", most_active_users(aggregates), "user_id"),
        _format_section("monthly_activity", monthly_activity(aggregates), "month"),
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_totals(aggregates: RatingAggregates, metadata: DataFrame) -> DataFrame:
    def build_row(
        rank: int, label: str, df: DataFrame, n: Column, mean: Column
    ) -> DataFrame:
        literals = F.lit(rank).alias("rank"), F.lit(label).alias("label")
        return df.agg(
            *literals, F.coalesce(n, F.lit(0)).alias("n"), mean.alias("avg_rating")
        )

    return (
        build_row(1, "movies", metadata, F.count("*"), F.lit(None))
        .union(
            build_row(
                2,
                "ratings",
                aggregates.by_stars,
                F.sum("n"),
                F.sum("rating_sum") / F.sum("n"),
            )
        )
        .union(build_row(3, "users", aggregates.by_user, F.count("*"), F.lit(None)))
    )


def _format_section(name: str, df: DataFrame, label_col: str) -> DataFrame:
    mean = "avg_rating" if "avg_rating" in df.columns else "double(NULL) AS avg_rating"
    return df.selectExpr(
        f"'{name}' AS section",
        "rank AS ordinal",
        f"string({label_col}) AS label",
        "n",
        mean,
    )


def _rank_ascending(chart_points: DataFrame, key: str) -> DataFrame:
    return chart_points.select(
        F.row_number().over(Window.orderBy(key)).alias("rank"), "*"
    )
