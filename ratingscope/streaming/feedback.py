"""Streaming jobs for the daily feedback log, watchlists and user histories.

None of them sets a watermark. Their merges are order-independent, so late events need no special
handling, and all state is kept in the target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingscope.operators.feedback import (
    list_decisions,
    get_saved_movies,
    user_histories,
)
from ratingscope.sources.feedback_log import parse_posts, log_lines
from ratingscope.streaming.control import start
from ratingscope.streaming.merged_table import MergedTable


def ingest_posts(
    posts: DataFrame,
    log_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    files_per_day: int = 32,
) -> StreamingQuery:
    """Validate posts and append the accepted ones to the daily log, exactly once.

    Each micro-batch writes at most `files_per_day` files per daily partition, regardless of the
    number of input tasks. Progress reports include the batch's `posted` and `accepted` row counts.
    """
    row_count = F.count("*").alias("rows")
    events = parse_posts(posts.observe("posted", row_count)).observe(
        "accepted", row_count
    )
    lines = log_lines(events).withColumn("part", F.spark_partition_id() % files_per_day)
    repartitioned_df = lines.repartition("file_name", "part").drop("part")
    writer = repartitioned_df.writeStream.format("text").partitionBy("file_name")
    return start(writer.option("path", log_dir), checkpoint, trigger_interval)


def maintain_watchlists(
    events: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge additions and removals into the table that `read_watchlists` reads.

    Removals are kept as tombstones so that an older, late-arriving addition cannot undo them.
    """
    table = _watchlist_table(events.sparkSession, table_dir)
    return start(
        events.writeStream.foreachBatch(table.add_batch), checkpoint, trigger_interval
    )


def read_watchlists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each user's saved movies as of the last committed batch."""
    return get_saved_movies(_watchlist_table(spark, table_dir).read())


def maintain_histories(
    events: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch's latest events per user into the table that `read_histories` reads."""
    table = _history_table(events.sparkSession, table_dir)
    unranked = events.withColumn("rank", F.lit(0))
    return start(
        unranked.writeStream.foreachBatch(table.add_batch), checkpoint, trigger_interval
    )


def read_histories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each user's latest events as of the last committed batch."""
    return _history_table(spark, table_dir).read()


def _watchlist_table(spark: SparkSession, table_dir: str) -> MergedTable:
    schema = "user_id string, movie_id string, ts timestamp, action_name string"
    return MergedTable(spark, table_dir, schema, list_decisions)


def _history_table(spark: SparkSession, table_dir: str) -> MergedTable:
    schema = (
        "user_id string, rank int, ts timestamp, movie_id string, action_name string"
    )
    return MergedTable(spark, table_dir, schema, user_histories)
