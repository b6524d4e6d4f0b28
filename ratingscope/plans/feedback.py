"""Queries over user feedback: the event log, histories, watchlists and trending charts."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.functions.times import as_utc
from ratingscope.jobs.feedback import (
    build_trending_chart_from_log,
    ingest_feedback_posts,
)
from ratingscope.operators import feedback, trending
from ratingscope.operators.catalogue import enrich_lists_with_metadata
from ratingscope.sources import feedback_log
from ratingscope.sources.scratch import checkpoint, create_scratch_folder

# Queries use fixed timestamps instead of the system clock so that charts are reproducible.
DEFAULT_AS_OF = datetime(2024, 3, 1, tzinfo=UTC)
NEXT_QUARTER_AS_OF = datetime(2024, 6, 1, tzinfo=UTC)


def record_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the posted feedback, append it to the daily log, and return that log."""
    log_folder = out_dir or create_scratch_folder(spark)
    ingest_feedback_posts(Dataset(spark, data_dir).table("feedback_posts"), log_folder)
    return feedback_log.read_log(spark, log_folder)


def read_feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse events from a table of raw log lines, dropping malformed records."""
    return feedback_log.read_log(spark, _unpack_log(Dataset(spark, data_dir)))


def feedback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 events per user and site-wide (marked by an empty `history_of`)."""
    events = Dataset(spark, data_dir).feedback
    columns = ("rank", "ts", "user_id", "movie_id", "action_name")
    user_histories = feedback.user_histories(events).selectExpr(
        "user_id AS history_of", *columns
    )
    return user_histories.union(
        feedback.get_site_history(events).selectExpr("''", *columns)
    )


def recent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 distinct movies each user most recently interacted with, plus metadata."""
    data = Dataset(spark, data_dir)
    return enrich_lists_with_metadata(feedback.recent_movies(data.feedback), data.meta)


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies currently on each user's watchlist, with metadata."""
    data = Dataset(spark, data_dir)
    return enrich_lists_with_metadata(feedback.watchlists(data.feedback), data.meta)


def feedback_window(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = (DEFAULT_AS_OF, NEXT_QUARTER_AS_OF),
) -> DataFrame:
    """Return daily event counts within the trending window for each as-of time."""
    events = Dataset(spark, data_dir).feedback
    daily_counts = checkpoint(
        events.groupBy("log_date").agg(F.count("*").alias("event_count"))
    )

    def get_window_counts(as_of: datetime) -> DataFrame:
        window = trending.find_window(daily_counts, as_of)
        as_of_date = as_utc(as_of).date()
        return trending.filter_to_window(daily_counts, window).selectExpr(
            f"DATE '{as_of_date}' AS as_of_date",
            "*",
            f"{window.is_fallback} AS is_fallback",
        )

    return reduce(DataFrame.union, map(get_window_counts, as_of_times))


def decayed_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score movies by saves over the full log with a 14-day half-life, raw and min-max scaled."""
    scores = checkpoint(
        trending.compute_decayed_scores(Dataset(spark, data_dir).feedback, as_of)
    )
    return trending.minmax_scale(scores, "trend", "scaled_trend")


def trending_movies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the top 20 trending movies directly from the raw log files."""
    data = Dataset(spark, data_dir)
    return build_trending_chart_from_log(
        _unpack_log(data), data.popularity, data.meta, as_of
    )


def trending_per_user(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a top 20 chart for each user from their own feedback and overall popularity."""
    data = Dataset(spark, data_dir)
    return trending.build_user_charts(data.feedback, data.popularity, as_of)


def trending_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the end-of-day trending chart for every log date."""
    data = Dataset(spark, data_dir)
    return trending.build_daily_charts(data.feedback, data.popularity)


def _unpack_log(data: Dataset) -> str:
    log_folder = create_scratch_folder(data.spark)
    feedback_log.append_lines(data.table("feedback_lines"), log_folder)
    return log_folder
