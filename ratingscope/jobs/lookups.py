"""Lookup routes for users, genres, years and histories, served from stored artifacts and logs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.operators import feedback
from ratingscope.operators.catalogue import genre_vocabulary
from ratingscope.operators.serving import list_users
from ratingscope.sources.artifacts import read_artifact
from ratingscope.sources.feedback_log import read_log

LOOKUP_ROUTES = ("history", "users", "genres", "years")
# Subfolder of the artifacts folder that holds the daily feedback log.
LOG_FOLDER = "feedback"

_EVENT_COLUMN_TYPES = {"ts": "timestamp", "user_id": "string", "action_name": "string"}


def run_lookup(
    spark: SparkSession,
    artifacts_dir: str,
    route: str,
    user_id: str | None = None,
    n: int | None = None,
) -> DataFrame:
    """Return lookup rows of `route`, `asked_user`, `ordinal`, `item` and history event columns.

    History is filtered to `user_id` if set and is otherwise site-wide. The limit `n` defaults to
    20 events, 200 users, and all genres and years. A missing artifact or log yields no rows.
    """
    limit_kwargs = {} if n is None else {"n": n}
    match route:
        case "history":
            events = read_log(spark, f"{artifacts_dir}/{LOG_FOLDER}")
            events = events.filter(events.user_id == user_id) if user_id else events
            latest_events = feedback.get_site_history(events, **limit_kwargs)
            return _format_history_rows(
                latest_events.withColumn("asked_user", F.lit(user_id or ""))
            )
        case "users":
            result = list_users(
                read_artifact(spark, artifacts_dir, "user_topn"), **limit_kwargs
            )
            return _format_lookup_rows(
                route, result.withColumnRenamed("user_id", "item")
            )
        case "genres" | "years":
            meta = read_artifact(spark, artifacts_dir, "movies_meta")
            items = (
                genre_vocabulary(meta)
                if route == "genres"
                else meta.select("release_year")
            )
            ordinal = F.row_number().over(Window.orderBy("item"))
            result = (
                items.toDF("item").dropna().distinct().withColumn("ordinal", ordinal)
            )
            return _format_lookup_rows(
                route, result if n is None else result.filter(result.ordinal <= n)
            )
    raise ValueError(f"There is no lookup route {route}")


def run_all_lookups(
    spark: SparkSession, artifacts_dir: str, routes: Sequence[str] = LOOKUP_ROUTES
) -> DataFrame:
    """Union each route's default results, adding per-user histories if `history` is requested."""
    results = [run_lookup(spark, artifacts_dir, route) for route in routes]
    if "history" in routes:
        user_histories = feedback.user_histories(
            read_log(spark, f"{artifacts_dir}/{LOG_FOLDER}")
        )
        results.append(
            _format_history_rows(
                user_histories.withColumn("asked_user", F.col("user_id"))
            )
        )
    return reduce(DataFrame.union, results)


def _format_history_rows(events: DataFrame) -> DataFrame:
    columns = ("asked_user", "rank AS ordinal", "movie_id AS item")
    return events.selectExpr("'history' AS route", *columns, *_EVENT_COLUMN_TYPES)


def _format_lookup_rows(route: str, df: DataFrame) -> DataFrame:
    null_event_columns = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _EVENT_COLUMN_TYPES.items()
    )
    columns = (
        f"'{route}' AS route",
        "'' AS asked_user",
        "ordinal",
        "string(item) AS item",
    )
    return df.selectExpr(*columns, *null_event_columns)
