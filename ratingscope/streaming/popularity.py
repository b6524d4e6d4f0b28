"""Incrementally update movie popularity from a stream of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingscope.operators.catalogue import with_metadata
from ratingscope.operators.cleaning import valid_ratings
from ratingscope.operators.ranking import top_n_per_group
from ratingscope.session import session_settings
from ratingscope.sources.artifacts import publish_artifact
from ratingscope.streaming.control import start
from ratingscope.streaming.merged_table import MergedTable

# Each state store partition commits a file per batch, and per-movie state needs few partitions.
_MAX_STATE_PARTITIONS = 64

_SCHEMA = (
    "movie_id bigint, pop_score bigint, avg_rating double, "
    "title string, genres string, release_year int"
)


def maintain_popularity(
    ratings: DataFrame,
    metadata: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    artifacts_dir: str | None = None,
) -> StreamingQuery:
    """Upsert each batch's updated movies into the table that `read_popularity` reads.

    Spark's state store holds one running count and sum per movie, so state size scales with the
    number of movies rather than ratings. If `artifacts_dir` is set, each batch also overwrites
    the popularity artifact there.
    """
    spark = ratings.sparkSession
    table = _popularity_table(spark, table_dir)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.add_batch(with_metadata(batch_df, metadata), batch_id)
        if artifacts_dir:
            publish_artifact(table.read(), artifacts_dir, "popularity")

    rating_stats = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("pop_score"), F.avg("rating").alias("avg_rating"))
    )
    writer = rating_stats.writeStream.outputMode("update").foreachBatch(upsert)
    # The query copies the session config on start and stores the partition count in its checkpoint.
    num_partitions = min(_MAX_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return start(writer, checkpoint, trigger_interval)


def read_popularity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each movie's rating count, mean rating and metadata as of the last committed batch."""
    return _popularity_table(spark, table_dir).read()


def _popularity_table(spark: SparkSession, table_dir: str) -> MergedTable:
    def get_latest_records(df: DataFrame) -> DataFrame:
        """Return the latest row per movie. Counts only increase, so it has the highest count."""
        return top_n_per_group(df, ["movie_id"], [F.desc("pop_score")], 1)

    return MergedTable(spark, table_dir, _SCHEMA, get_latest_records)
