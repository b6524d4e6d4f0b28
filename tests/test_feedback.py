"""Example-based tests for the feedback log, watchlists and trending. All events are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.jobs.feedback import (
    IngestCounts,
    build_trending_chart_from_log,
    ingest_feedback_posts,
)
from ratingscope.operators import feedback, trending
from ratingscope.operators.trending import LogWindow, TrendSettings
from ratingscope.schemas import ARTIFACT_SCHEMAS, TABLE_SCHEMAS
from ratingscope.sources import feedback_log
from ratingscope.sources.tables import empty_table, create_local_dataframe
from tests.helpers import get_physical_plan, collect_sorted_rows

NOW = datetime(2024, 3, 1, tzinfo=UTC)


def make_event(movie_id, action, days_ago=0, user_id="u"):
    ts = None if days_ago is None else NOW - timedelta(days_ago)
    return (ts or NOW).date(), ts, user_id, movie_id, action


def make_post_body(movie_id, **overrides):
    return json.dumps(
        {"userId": "é", "movieId": movie_id, "action": "list", **overrides}
    )


def collect_scores(chart_df):
    return [
        (movie_id, round(score, 6))
        for _, movie_id, score in collect_sorted_rows(
            chart_df, "rank", "movie_id", "score"
        )
    ]


@pytest.fixture
def popularity(spark):
    counts = [("a", 10), ("b", 60), ("c", 110), ("d", 35)]
    return create_local_dataframe(spark, counts, "movie_id string, pop_score bigint")


@pytest.mark.parametrize(
    ("extra", "settings", "expected"),
    [
        ([], TrendSettings(), [("a", 0.8), ("c", 0.2), ("b", 0.1), ("d", 0.05)]),
        (
            [make_event("c", "click")],
            TrendSettings(length=2),
            [("a", 0.8), ("b", 0.233333)],
        ),
        (
            [make_event("x", "click")],
            TrendSettings(click_weight=2, blend=-1, length=1),
            [("x", 1.0)],
        ),
        ([], TrendSettings(blend=7, length=2), [("c", 1.0), ("b", 0.5)]),
    ],
)
def test_chart_blends_trend_and_popularity(
    spark, popularity, extra, settings, expected
):
    rows = [
        make_event("a", "list"),
        make_event("a", "list", 14),
        make_event("b", "list", 28),
        make_event("d", "like"),
    ]
    events_df = create_local_dataframe(spark, rows + extra, TABLE_SCHEMAS["feedback"])
    trends_df = trending.compute_decayed_scores(events_df, NOW, settings)
    assert (
        collect_scores(trending.build_chart(trends_df, popularity, settings))
        == expected
    )
    assert (
        collect_scores(trending.build_user_charts(events_df, popularity, NOW, settings))
        == expected
    )


def test_minmax_scale_returns_zero_when_values_differ_only_by_rounding(spark):
    sums_df = create_local_dataframe(
        spark, [(0.1 + 0.2 + 0.3,), (0.3 + 0.2 + 0.1,)], "trend double"
    )
    assert collect_sorted_rows(
        trending.minmax_scale(sums_df, "trend", "scaled"), "scaled"
    ) == [(0,), (0,)]


def test_window_falls_back_to_latest_five_log_dates():
    log_dates = [date(2024, 1, day) for day in (1, 2, 3, 5, 8, 13, 21)]
    assert trending.choose_window(log_dates, NOW, 30) == LogWindow(
        date(2024, 1, 3), True
    )
    assert trending.choose_window(log_dates[:2], NOW, 30) == LogWindow(
        date(2024, 1, 1), True
    )
    assert trending.choose_window(log_dates, NOW, 40) == LogWindow(date(2024, 1, 21))
    assert trending.choose_window([], NOW, -5) == LogWindow(NOW.date())


def test_watchlists_use_latest_event_and_prefer_removal_on_ties(spark):
    rows = [
        *(make_event("removed", "list", 2), make_event("removed", "unlist", 1)),
        *(
            make_event("back", "list", 3),
            make_event("back", "unlist", 2),
            make_event("back", "list", 1),
        ),
        *(make_event("tied", "list", 1), make_event("tied", "unlist", 1)),
        *(make_event("timed", "list", 9), make_event("timed", "unlist", None)),
        *(
            make_event("untimed tie", "list", None),
            make_event("untimed tie", "unlist", None),
        ),
        make_event("untimed", "list", None),
    ]
    watchlists_df = feedback.watchlists(
        create_local_dataframe(spark, rows, TABLE_SCHEMAS["feedback"])
    )
    assert collect_sorted_rows(watchlists_df, "movie_id") == [
        ("back",),
        ("timed",),
        ("untimed",),
    ]


def test_ingest_appends_json_lines_to_existing_log(spark, tmp_path):
    (tmp_path / "2024-03-01.jsonl").write_text(make_post_body("earlier"))
    rows = [
        (NOW, make_post_body("1", ts="2020-01-01T00:00:00")),
        (NOW - timedelta.resolution, make_post_body("2")),
    ]
    posts_df = create_local_dataframe(
        spark,
        [*rows, (NOW, make_post_body(3)), (NOW, None)],
        TABLE_SCHEMAS["feedback_posts"],
    )
    for _ in range(2):
        assert ingest_feedback_posts(posts_df, str(tmp_path)) == IngestCounts(
            accepted=2, refused=2
        )
    assert ingest_feedback_posts(
        posts_df.filter("body_text IS NULL"), str(tmp_path)
    ) == IngestCounts(0, 1)

    log_rows = collect_sorted_rows(
        feedback_log.read_log(spark, str(tmp_path)), "movie_id", "log_date"
    )
    today = date(2024, 3, 1)
    yesterday = date(2024, 2, 29)
    assert log_rows == [("1", today)] * 2 + [("2", yesterday)] * 2 + [
        ("earlier", today)
    ]
    expected_line = '{"ts":"2024-02-29T23:59:59.999999","userId":"é","movieId":"2","action":"list"}\n'
    assert [
        part.read_text("utf-8") for part in tmp_path.glob("*02-29.jsonl/part-*")
    ] == [expected_line] * 2


def test_read_log_prunes_files_outside_date_window(spark, tmp_path):
    for name in (
        "2024-01-30.jsonl",
        "2024-01-31.jsonl",
        "backup.jsonl",
        "2024-02-01.jsonl.tmp",
    ):
        (tmp_path / name).write_text(make_post_body("1"))
    events_df = feedback_log.read_log(spark, str(tmp_path), since=date(2024, 1, 31))
    assert [path.rpartition("/")[2] for path in events_df.inputFiles()] == [
        "2024-01-31.jsonl"
    ]


def test_filters_do_not_reparse_log_lines(spark, tmp_path):
    (tmp_path / "2024-01-31.jsonl").write_text(make_post_body("1"))
    events_df = feedback_log.read_log(spark, str(tmp_path))
    assert (
        get_physical_plan(trending.compute_decayed_scores(events_df, NOW)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_chart_handles_missing_and_stale_logs(spark, popularity, tmp_path):
    log_dir = tmp_path / "log"
    metadata_df = empty_table(spark, ARTIFACT_SCHEMAS["movies_meta"])
    assert (
        feedback_log.read_log(spark, str(log_dir)).schema == TABLE_SCHEMAS["feedback"]
    )
    assert collect_scores(
        build_trending_chart_from_log(str(log_dir), popularity, metadata_df, NOW)
    )[0] == ("c", 0.2)

    log_dir.mkdir()
    for day, movie_id in enumerate(["too old", "x", "x", "x", "y", "y"], 1):
        (log_dir / f"2023-01-0{day}.jsonl").write_text(make_post_body(movie_id))
    scores = dict(
        collect_scores(
            build_trending_chart_from_log(str(log_dir), popularity, metadata_df, NOW)
        )
    )
    assert (scores["x"], scores["y"], scores.get("too old")) == (0.8, 0.0, None)
    assert collect_scores(
        build_trending_chart_from_log(
            str(log_dir), popularity, metadata_df, NOW, user_id="new"
        )
    )[0] == ("c", 0.2)


def test_dataset_reads_raw_feedback_log_and_poster_cache(spark, tmp_path):
    (tmp_path / "feedback").mkdir()
    (tmp_path / "feedback" / "2024-01-31.jsonl").write_text(make_post_body("1"))
    (tmp_path / "feedback" / "backup.jsonl").write_text(make_post_body("2"))
    (tmp_path / "poster_cache.json").write_text('{"1": "/a.jpg"}')
    dataset = Dataset(spark, str(tmp_path))
    assert collect_sorted_rows(feedback.watchlists(dataset.feedback)) == [
        ("é", "1", None)
    ]
    assert collect_sorted_rows(dataset.posters) == [("1", "/a.jpg")]


@pytest.mark.parametrize("days_ahead", [35 * 365, 7000 * 365])
def test_far_future_events_preserve_relative_scores(spark, days_ahead):
    movie_offsets = zip("aabc", (0, 0, 0, 14))
    rows = [
        make_event(movie_id, "list", offset_days - days_ahead)
        for movie_id, offset_days in movie_offsets
    ]
    rows += [make_event("c", "list"), make_event("d", "click", -7900 * 365)]
    events_df = create_local_dataframe(spark, rows, TABLE_SCHEMAS["feedback"])
    daily_trend_args = (
        trending.aggregate_daily_activity(events_df),
        F.lit(int(NOW.timestamp())),
        TrendSettings(),
    )
    for trends_df in (
        trending.compute_decayed_scores(events_df, NOW),
        trending.compute_trends_from_activity(*daily_trend_args),
    ):
        scaled_scores = dict(
            collect_sorted_rows(
                trending.minmax_scale(trends_df, "trend", "share"), "movie_id", "share"
            )
        )
        assert scaled_scores == pytest.approx({"a": 1, "b": 0.5, "c": 0.25, "d": 0})
