"""Tests that streams match batch results regardless of order, batch boundaries or failures."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.operators.trending import TrendSettings
from ratingscope.plans import streams, streams_sql
from ratingscope.plans.feedback import DEFAULT_AS_OF
from ratingscope.sources import feedback_log
from ratingscope.sources.tables import create_local_dataframe, stream_table
from ratingscope.streaming import feedback, popularity
from ratingscope.streaming.merged_table import MergedTable
from ratingscope.streaming.trending import StreamingTrendingChart
from tests import awkward_data
from tests.helpers import append_parquet_file, collect_sorted_rows
from tests.sql_check import assert_matches_sql


@pytest.fixture
def feed(spark, tmp_path):
    """Stream an edge-case table in random order as four micro-batches, crashing after the second.

    The simulated crash occurs after the batch's output is written but before it is committed to
    the checkpoint, so the restarted query replays that batch.
    """

    def run_stream(table_name, start_query):
        rows = awkward_data.tables()[table_name]
        random.Random(5).shuffle(rows)
        source = tmp_path / "source"
        checkpoint = tmp_path / "checkpoint"
        for batch_ids in ((0, 1), (2, 3)):
            for batch_id in batch_ids:
                append_parquet_file(source, table_name, rows[batch_id::4])
            stream_df = stream_table(
                spark, str(source), table_name, {"maxFilesPerTrigger": "1"}
            )
            query = start_query(stream_df, str(checkpoint))
            query.awaitTermination()
            for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
                Path(checkpoint, "commits", commit_file).unlink(missing_ok=True)
        assert [progress.batchId for progress in query.recentProgress] == [1, 2, 3]
        return query

    return run_stream


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_feedback_log_matches_batch_result(spark, awkward_dir, feed, output):
    query = feed(
        "feedback_posts",
        lambda df, checkpoint: feedback.ingest_posts(df, output, checkpoint),
    )
    events_df = feedback_log.read_log(spark, output)
    assert_matches_sql(events_df, streams_sql.STREAM_RECORD_FEEDBACK, awkward_dir)
    metrics = query.lastProgress.observedMetrics
    assert metrics["posted"].rows > metrics["accepted"].rows > 0
    with pytest.raises(ValueError, match="written by a stream"):
        feedback_log.append_lines(feedback_log.log_lines(events_df), output)


def test_watchlists_match_batch_result(spark, awkward_dir, feed, output):
    feed(
        "feedback",
        lambda df, checkpoint: feedback.maintain_watchlists(df, output, checkpoint),
    )
    watchlists_df = feedback.read_watchlists(spark, output)
    assert_matches_sql(watchlists_df, streams_sql.STREAM_WATCHLISTS, awkward_dir)


def test_histories_match_batch_result(spark, awkward_dir, feed, output):
    feed(
        "feedback",
        lambda df, checkpoint: feedback.maintain_histories(df, output, checkpoint),
    )
    histories_df = feedback.read_histories(spark, output)
    assert_matches_sql(histories_df, streams_sql.STREAM_FEEDBACK_HISTORY, awkward_dir)


def test_trending_matches_batch_result(spark, awkward_dir, feed, output):
    dataset = Dataset(spark, awkward_dir)

    def create_chart(**settings):
        return StreamingTrendingChart(
            output,
            dataset.popularity,
            dataset.movies,
            DEFAULT_AS_OF,
            TrendSettings(**settings),
        )

    feed("feedback", lambda df, checkpoint: create_chart().follow(df, checkpoint))
    assert_matches_sql(create_chart().read(), streams_sql.STREAM_TRENDING, awkward_dir)
    with pytest.raises(ValueError, match="another half-life"):
        create_chart(half_life_days=7)


def test_query_resumes_on_date_partitioned_table(spark, awkward_dir, tmp_path, output):
    events_df = Dataset(spark, awkward_dir).feedback
    with pytest.raises(FileNotFoundError):
        streams.stream_watchlists(spark, str(tmp_path))
    for name in ("ratings.parquet", "movies.parquet"):
        (tmp_path / name).symlink_to(Path(awkward_dir, name))
    for date_filter in ("log_date >= '2024-02-10'", "log_date < '2024-02-10'"):
        events_df.filter(date_filter).write.parquet(
            str(tmp_path / "feedback.parquet"), "append", "log_date"
        )
        chart_df = streams.stream_trending(spark, str(tmp_path), output)
    assert_matches_sql(chart_df, streams_sql.STREAM_TRENDING, awkward_dir)


def test_trending_refreshes_popularity_and_distinguishes_far_future_saves(
    spark, tmp_path, output
):
    popularity_rows = [(1, 5), (2, 0)]
    source = str(tmp_path / "source")
    movies_df = create_local_dataframe(spark, [], "movie_id bigint, title string")

    def get_current_popularity():
        return create_local_dataframe(
            spark, popularity_rows, "movie_id bigint, pop_score bigint"
        )

    def process_save_event(year, movie_id):
        event = (
            date(2024, 2, 29),
            datetime(year, 1, 1, tzinfo=UTC),
            "7",
            movie_id,
            "list",
        )
        append_parquet_file(source, "feedback", [event])
        events_df = stream_table(spark, source, "feedback")
        chart.follow(events_df, str(tmp_path / "checkpoint")).awaitTermination()
        return dict(collect_sorted_rows(chart.read(), "movie_id", "score"))

    chart = StreamingTrendingChart(
        output, get_current_popularity, movies_df, DEFAULT_AS_OF
    )
    assert process_save_event(2059, "8") == {"1": 0.2, "2": 0, "8": 0}
    popularity_rows[1] = 2, 9
    assert process_save_event(2061, "9") == {"1": 0, "2": 0.2, "8": 0, "9": 0.8}


def test_merged_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    def open_table():
        return MergedTable(
            spark,
            str(tmp_path),
            "id bigint",
            lambda df: df.agg(F.sum("id").alias("id")),
            2,
        )

    table = open_table()
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.add_batch(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert [(part.first, part.last) for part in table.parts()] == [(0, 4)]

    spark.range(7, 8).write.parquet(str(tmp_path / "slot-0"), "overwrite")
    assert collect_sorted_rows(open_table().read()) == [(11_111,)]
    open_table().add_batch(spark.range(100_000, 100_001), 5)
    assert collect_sorted_rows(open_table().read()) == [(111_111,)]
    with pytest.raises(ValueError, match="another checkpoint"):
        open_table().add_batch(spark.range(1), 0)


def test_small_batches_and_restarts_do_not_rewrite_table_or_add_directories(
    spark, tmp_path
):
    def open_table():
        return MergedTable(
            spark, str(tmp_path), "id bigint", lambda df: df.distinct(), 3
        )

    open_table().add_batch(spark.range(200_000), 0)
    (large_part,) = open_table().parts()
    files = set(tmp_path.glob(f"slot-{large_part.slot}/*"))
    for batch_id in range(1, 21):
        open_table().add_batch(spark.range(-batch_id, 1, numPartitions=1), batch_id)
    assert open_table().parts()[-1] == large_part and files == set(
        tmp_path.glob(f"slot-{large_part.slot}/*")
    )
    assert len(list(tmp_path.iterdir())) == 7
    assert open_table().read().count() == 200_020
