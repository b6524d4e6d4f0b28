"""Jobs that write the feedback log and build the trending chart from it."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ratingscope.operators import trending
from ratingscope.operators.catalogue import with_metadata
from ratingscope.operators.trending import TrendSettings
from ratingscope.reporting import report
from ratingscope.sources import feedback_log


@dataclass(frozen=True)
class IngestCounts:
    """Counts of accepted and rejected feedback posts."""

    accepted: int
    refused: int


def ingest_feedback_posts(posts: DataFrame, log_folder: str) -> IngestCounts:
    """Validate posts and append the accepted ones to the daily log, parsing each body once."""
    lines = feedback_log.log_lines(feedback_log.parse_posts(posts))
    accepted_count = feedback_log.append_lines(lines, log_folder)
    counts = IngestCounts(accepted_count, posts.count() - accepted_count)
    report("Feedback posts", **vars(counts))
    return counts


def build_trending_chart_from_log(
    log_folder: str,
    popularity: DataFrame,
    meta: DataFrame,
    as_of: datetime,
    settings: TrendSettings = TrendSettings(),
    user_id: str | None = None,
) -> DataFrame:
    """Build the trending chart with movie metadata, reading only log files in the time window.

    The window is derived from the file names. If there is no log, the chart uses popularity only.
    If `user_id` is set, events are filtered to that user.
    """
    spark = popularity.sparkSession
    log_dates = filter(None, feedback_log.list_log_files(spark, log_folder).values())
    window = trending.choose_window(log_dates, as_of, settings.window_days)
    report("Trending window", **vars(window))
    events = feedback_log.read_log(spark, log_folder, since=window.first_day)
    if user_id:
        events = events.filter(events.user_id == user_id)
    trend_scores = trending.compute_decayed_scores(events, as_of, settings)
    return with_metadata(trending.build_chart(trend_scores, popularity, settings), meta)
