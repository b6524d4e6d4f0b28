"""Approximate aggregations using mergeable sketches, with a fixed shuffle size per partition."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Retaining 2^14 hashes gives exact counts for small sets and a 0.8% standard error for large ones.
_LOG2_HASHES = 14

# Pre-merge sketches in this many groups so that no single task has to read all of them.
_MERGE_GROUPS = 256

# The error of a frequent-items sketch with m slots over N rows is at most this factor times N / m.
_ERROR_PER_SLOT = 3.5


def compute_approx_summary(ratings: DataFrame) -> DataFrame:
    """Summarize cleaned ratings: exact count and mean, approximate distinct users and movies."""
    partial_aggs = _group_for_merge(ratings).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.theta_sketch_agg("user_id", _LOG2_HASHES).alias("users"),
        F.theta_sketch_agg("movie_id", _LOG2_HASHES).alias("movies"),
    )
    return partial_aggs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rating_count"),
        (F.sum("rating_sum") / F.sum("n")).alias("avg_rating"),
        F.theta_sketch_estimate(F.theta_union_agg("users", _LOG2_HASHES)).alias(
            "approx_users"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("movies", _LOG2_HASHES)).alias(
            "approx_movies"
        ),
    )


def find_frequent_tags(
    tags: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return tags that make up at least `min_share` of all tag rows, with an `approx_count`.

    There are no false negatives, and no false positives below `min_share - error`. Counts are
    accurate to within `error` times the total row count.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    num_slots = math.ceil(_ERROR_PER_SLOT / (error / 2))
    max_tags = math.ceil(1 / (min_share - error / 2))
    partial_aggs = _group_for_merge(tags.filter("tag_text IS NOT NULL")).agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(tag_text, {num_slots}) AS sketch"),
    )
    return (
        partial_aggs.groupBy(F.lit(True))
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"approx_top_k_combine(sketch, {num_slots}) AS sketch"),
        )
        .selectExpr(
            "n",
            f"inline(approx_top_k_estimate(sketch, {min(num_slots, 2 * max_tags)}))",
        )
        .filter(F.col("count") >= (min_share - error / 2) * F.col("n"))
        .selectExpr("item AS tag_text", "count AS approx_count")
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
