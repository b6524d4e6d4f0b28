"""Descriptive statistics of ratings by genre, title, tag and release year.

`facts` has one row per rating and `stats` one row per movie; see `ratingscope.operators.facts`.
Unpartitioned windows run only over tables aggregated by genre or year.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.titles import decade
from ratingscope.operators.ranking import top_n_rows
from ratingscope.sources.scratch import checkpoint

WHISKER_IQR_MULTIPLIER = 1.5


def describe(
    facts: DataFrame, columns: Sequence[str] = ("rating", "release_year")
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max in one pass."""

    def summarize_column(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("fact_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return facts.agg(F.array(*map(summarize_column, columns)).alias("rows")).select(
        F.inline("rows")
    )


def compute_box_stats(facts: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count from counts per `rating` value."""
    counts = checkpoint(facts.groupBy("rating").count())
    quartiles = counts.agg(
        F.percentile("rating", [0.25, 0.5, 0.75], F.col("count"))
    ).scalar()
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[2]
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = F.col("rating").between(
        q1 - max_whisker_length, q3 + max_whisker_length
    )
    return counts.withColumn("quartiles", quartiles).agg(
        F.max(q1).alias("q1"),
        F.max(F.col("quartiles")[1]).alias("median_rating"),
        F.max(q3).alias("q3"),
        F.min(F.when(is_inlier, F.col("rating"))).alias("lower_whisker"),
        F.max(F.when(is_inlier, F.col("rating"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~is_inlier, F.col("count"))), F.lit(0)).alias(
            "outlier_count"
        ),
    )


def year_histogram(stats: DataFrame, bins: int = 40) -> DataFrame:
    """Count ratings in equal-width bins over the release year range, omitting empty bins."""
    year = F.col("release_year")
    global_window = Window.partitionBy()
    year_totals = _aggregate_totals(stats, year).withColumns(
        {
            "low": F.min(year).over(global_window),
            "high": F.max(year).over(global_window),
        }
    )
    min_year = F.col("low")
    span = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    bin_index = F.floor(F.try_divide(bins * (year - min_year), span))
    bin_no_expr = F.least(F.lit(bins), 1 + F.coalesce(bin_index, F.lit(0))).cast("int")
    return (
        year_totals.withColumn("bin_no", bin_no_expr)
        .groupBy(
            "bin_no",
            (min_year + (bin_no - 1) * span / bins).alias("bin_start"),
            (min_year + bin_no * span / bins).alias("bin_end"),
        )
        .agg(F.sum("fact_count").alias("fact_count"))
    )


def aggregate_by_genre(stats: DataFrame) -> DataFrame:
    """Compute `fact_count` and `avg_rating` per `genre`, without normalizing genre names."""
    return _aggregate_totals(_explode_genres(stats), "genre")


def genre_ratings(stats: DataFrame) -> DataFrame:
    """Rank genres by rating count and by mean rating, and add the median of the genre means."""
    return aggregate_by_genre(stats).withColumns(
        {
            "count_rank": F.row_number().over(
                Window.orderBy(F.desc("fact_count"), "genre")
            ),
            "rating_rank": F.row_number().over(
                Window.orderBy(F.desc("avg_rating"), "genre")
            ),
            "median_avg_rating": F.median("avg_rating").over(Window.partitionBy()),
        }
    )


def aggregate_by_genre_decade(stats: DataFrame) -> DataFrame:
    """Compute `fact_count` and `avg_rating` per `genre` and `release_decade`."""
    release_decade = decade(F.col("release_year")).alias("release_decade")
    return _aggregate_totals(_explode_genres(stats), "genre", release_decade)


def get_top_genre_trends(decade_totals: DataFrame, n: int = 10) -> DataFrame:
    """Return per-decade rating counts for the `n` most rated genres, with their `genre_rank`."""
    genre_series = decade_totals.groupBy("genre").agg(
        F.sum("fact_count").alias("total"),
        F.collect_list(F.struct("release_decade", "fact_count")).alias("decades"),
    )
    top_genres = top_n_rows(genre_series, [F.desc("total"), "genre"], n, "genre_rank")
    return top_genres.select("genre", F.inline("decades"), "genre_rank")


def rating_by_year(stats: DataFrame) -> DataFrame:
    """Compute the mean rating per release year."""
    return _aggregate_totals(stats, "release_year").drop("fact_count")


def add_rolling_avg_rating(
    yearly_ratings: DataFrame, window_size: int = 5
) -> DataFrame:
    """Add a centred `rolling_avg` over `window_size` rows; null where the window is incomplete."""
    window = Window.orderBy("release_year").rowsBetween(
        -(window_size // 2), (window_size - 1) // 2
    )
    is_full_window = F.count("*").over(window) == window_size
    return yearly_ratings.withColumn(
        "rolling_avg", F.when(is_full_window, F.avg("avg_rating").over(window))
    )


def most_rated_titles(stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most rated titles; remakes with the same title are counted together."""
    ranked = top_n_rows(
        _aggregate_totals(stats, "clean_title"),
        [F.desc("fact_count"), "clean_title"],
        n,
    )
    return ranked.select("rank", "clean_title", "fact_count")


def top_rated_movies(
    stats: DataFrame, count_threshold: int = 500, n: int = 10
) -> DataFrame:
    """Return the `n` highest rated movies with more than `count_threshold` ratings."""
    eligible_movies = stats.filter(F.col("rating_count") > count_threshold)
    ranked = top_n_rows(eligible_movies, [F.desc("avg_rating"), "movie_id"], n)
    return ranked.select(
        "rank", "movie_id", "clean_title", "avg_rating", "rating_count"
    )


def aggregate_by_tag(fact_tags: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """Compute `fact_count` and `avg_rating` per raw tag, for use as tag cloud weights."""
    filtered_tags = fact_tags.filter(~F.col("tag_text").isin(list(stop_words)))
    return filtered_tags.groupBy("tag_text").agg(
        F.count("*").alias("fact_count"), F.avg("rating").alias("avg_rating")
    )


def compute_breakdowns(stats: DataFrame, fact_tags: DataFrame) -> DataFrame:
    """Union all breakdowns in long format: `section`, `label`, `fact_count` and `avg_rating`."""
    sections = [
        ("genre", aggregate_by_genre(stats), F.col("genre")),
        (
            "decade_genre",
            aggregate_by_genre_decade(stats),
            F.concat_ws("|", "release_decade", "genre"),
        ),
        ("title", _aggregate_totals(stats, "clean_title"), F.col("clean_title")),
        (
            "year",
            _aggregate_totals(stats, "release_year"),
            F.col("release_year").cast("string"),
        ),
        ("tag", aggregate_by_tag(fact_tags), F.col("tag_text")),
    ]
    labelled = (
        df.select(
            F.lit(name).alias("section"),
            label.alias("label"),
            "fact_count",
            "avg_rating",
        )
        for name, df, label in sections
    )
    return reduce(DataFrame.unionByName, labelled)


def _explode_genres(stats: DataFrame) -> DataFrame:
    return stats.withColumn("genre", F.explode("genre_list"))


def _aggregate_totals(stats: DataFrame, *keys: Column | str) -> DataFrame:
    count = F.sum("rating_count")
    return stats.groupBy(*keys).agg(
        count.alias("fact_count"), (F.sum("rating_sum") / count).alias("avg_rating")
    )
