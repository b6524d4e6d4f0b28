"""Queries that run data quality checks and prepare ratings for training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.operators import audit, cleaning, sampling
from ratingscope.operators.indexing import IdIndex
from ratingscope.reporting import report
from ratingscope.session import run_concurrently


def audit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, off-scale and unmatched rows in the four source tables."""
    data = Dataset(spark, data_dir)
    return audit.audit_dataset(
        data.ratings, data.tags, data.movies, data.table("movie_links")
    )


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings with a `has_time` flag for rows that have a timestamp."""
    return Dataset(spark, data_dir).valid_ratings.withColumn(
        "has_time", F.isnotnull("rated_at")
    )


def filter_sparse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep complete ratings whose user and movie each had at least 20 ratings before filtering."""
    return Dataset(spark, data_dir).dense_ratings


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of complete ratings, where each user and movie has at least 20 ratings."""
    return cleaning.filter_k_core(
        cleaning.complete_ratings(Dataset(spark, data_dir).ratings)
    )


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% random sample of the valid ratings."""
    return sampling.sample_rows(Dataset(spark, data_dir).valid_ratings, 0.05)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid ratings a reproducible random `split`: 80% train and 20% test."""
    return sampling.assign_split(Dataset(spark, data_dir).valid_ratings)


def split_train_validation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete ratings a `split` for tuning: 80.1% train, 9.9% validation, 10% test."""
    complete = cleaning.complete_ratings(Dataset(spark, data_dir).ratings)
    ratings = sampling.assign_split(complete, sampling.TRAIN_VALIDATION_TEST_WEIGHTS)
    report(
        "Split sizes",
        **sampling.count_rows_per_split(
            ratings, sampling.TRAIN_VALIDATION_TEST_WEIGHTS
        ),
    )
    return ratings


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user and movie IDs in the valid ratings to zero-based indices, most frequent first."""
    ratings = Dataset(spark, data_dir).valid_ratings

    def build_index(kind: str) -> DataFrame:
        return IdIndex.build(ratings, f"{kind}_id").table.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS source_id",
            "dense_index",
            "rating_count",
        )

    users, movies = run_concurrently(
        spark, partial(build_index, "user"), partial(build_index, "movie")
    )
    return users.union(movies)
