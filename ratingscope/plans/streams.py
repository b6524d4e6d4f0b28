"""Queries that run a streaming job over all available data in a table and return its output.

When rerun with the same `out_dir`, a query resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.plans.feedback import DEFAULT_AS_OF
from ratingscope.sources.feedback_log import read_log
from ratingscope.sources.scratch import create_scratch_folder
from ratingscope.sources.tables import stream_table
from ratingscope.streaming import feedback, popularity
from ratingscope.streaming.trending import StreamingTrendingChart


def stream_record_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream feedback posts into the daily log and return the log."""
    output_dir, checkpoint_dir = _folders(spark, out_dir)
    posts = stream_table(spark, data_dir, "feedback_posts")
    feedback.ingest_posts(posts, output_dir, checkpoint_dir).awaitTermination()
    return read_log(spark, output_dir)


def stream_watchlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each user's watchlist from a stream of add and remove events."""
    output_dir, checkpoint_dir = _folders(spark, out_dir)
    events = stream_table(spark, data_dir, "feedback")
    feedback.maintain_watchlists(events, output_dir, checkpoint_dir).awaitTermination()
    return feedback.read_watchlists(spark, output_dir)


def stream_feedback_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user's latest 20 events from the feedback stream."""
    output_dir, checkpoint_dir = _folders(spark, out_dir)
    events = stream_table(spark, data_dir, "feedback")
    feedback.maintain_histories(events, output_dir, checkpoint_dir).awaitTermination()
    return feedback.read_histories(spark, output_dir)


def stream_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the ratings stream into a rating count and mean for each movie."""
    output_dir, checkpoint_dir = _folders(spark, out_dir)
    ratings = stream_table(spark, data_dir, "ratings")
    meta = Dataset(spark, data_dir).meta
    popularity.maintain_popularity(
        ratings, meta, output_dir, checkpoint_dir
    ).awaitTermination()
    return popularity.read_popularity(spark, output_dir)


def stream_trending(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain the top 20 trending movies from the feedback stream."""
    output_dir, checkpoint_dir = _folders(spark, out_dir)
    data = Dataset(spark, data_dir)
    chart = StreamingTrendingChart(output_dir, data.popularity, data.movies, as_of)
    chart.follow(
        stream_table(spark, data_dir, "feedback"), checkpoint_dir
    ).awaitTermination()
    return chart.read()


def _folders(spark: SparkSession, out_dir: str | None) -> tuple[str, str]:
    base_dir = out_dir or create_scratch_folder(spark)
    return f"{base_dir}/output", f"{base_dir}/checkpoint"
