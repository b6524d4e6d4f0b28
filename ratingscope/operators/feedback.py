"""Histories and watchlists built from feedback events. Ids are the raw strings sent by visitors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.operators.ranking import Order, top_n_per_group, top_n_rows

SAVE, REMOVE = "list", "unlist"
HISTORY_LENGTH = 20

_EVENT_COLUMNS = ("ts", "user_id", "movie_id", "action_name")


def filter_events_with_user(events: DataFrame) -> DataFrame:
    """Keep the events with a non-null, non-empty `user_id`."""
    return events.filter(F.col("user_id") != "")


def user_histories(events: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's latest `n` events of any action type, with their `rank`."""
    order = _latest_first_order("movie_id", "action_name")
    return top_n_per_group(
        filter_events_with_user(events).select(*_EVENT_COLUMNS), ["user_id"], order, n
    )


def get_site_history(events: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return the latest `n` events site-wide, with their `rank`."""
    return top_n_rows(
        events.select(*_EVENT_COLUMNS),
        _latest_first_order("user_id", "movie_id", "action_name"),
        n,
    )


def recent_movies(events: DataFrame, lookback: int = 50, n: int = 20) -> DataFrame:
    """Return the `n` most recent distinct movies in each user's latest `lookback` events."""
    interactions = filter_events_with_user(events).select("user_id", "ts", "movie_id")
    latest = top_n_per_group(
        interactions, ["user_id"], _latest_first_order("movie_id"), lookback, "place"
    )
    deduplicated = (
        latest.filter("movie_id IS NOT NULL")
        .groupBy("user_id", "movie_id")
        .agg(F.min("place").alias("place"))
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("user_id").orderBy("place"))
        .alias("rank")
    )
    return deduplicated.select("user_id", rank, "movie_id").filter(F.col("rank") <= n)


def list_decisions(events: DataFrame) -> DataFrame:
    """Return the latest save or remove event per user-movie pair, preferring removal on ties.

    Null timestamps are treated as oldest. The output is also an event table, so results from
    separate batches of a log can be merged by applying this function to their union.
    """

    def aggregate_action(action: str) -> tuple[Column, Column]:
        is_action = F.col("action_name") == action
        return F.max(is_action), F.max(F.when(is_action, F.col("ts")))

    has_save, saved_at = aggregate_action(SAVE)
    has_remove, removed_at = aggregate_action(REMOVE)
    is_save_newer = F.coalesce(saved_at > removed_at, saved_at.isNotNull())
    action = F.when(has_save & (~has_remove | is_save_newer), SAVE).otherwise(REMOVE)
    return (
        events.filter(F.col("action_name").isin(SAVE, REMOVE))
        .filter("user_id IS NOT NULL AND movie_id IS NOT NULL")
        .groupBy("user_id", "movie_id")
        .agg(F.max("ts").alias("ts"), action.alias("action_name"))
    )


def get_saved_movies(latest_events: DataFrame) -> DataFrame:
    """Return the pairs whose latest event is a save, with its timestamp as `listed_at`."""
    saved = latest_events.filter(F.col("action_name") == SAVE)
    return saved.select("user_id", "movie_id", F.col("ts").alias("listed_at"))


def watchlists(events: DataFrame) -> DataFrame:
    """Return each user's currently saved movies."""
    return get_saved_movies(list_decisions(events))


def _latest_first_order(*tie_breakers: str) -> Order:
    return [F.desc_nulls_last("ts"), *map(F.asc_nulls_last, tie_breakers)]
