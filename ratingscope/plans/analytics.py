"""Queries for the analytics page, over all valid ratings."""

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.operators import dashboard, sketches


def analytics_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all analytics page metrics in a single scan of the ratings."""
    dataset = Dataset(spark, data_dir)
    return dashboard.build_dashboard(dataset.valid_ratings, dataset.meta)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of movies, ratings, users and rated movies, plus the mean rating."""
    dataset = Dataset(spark, data_dir)
    return dashboard.dataset_summary(dataset.valid_ratings, dataset.movies)


def dataset_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics with approximate distinct user and movie counts, saving a shuffle."""
    return sketches.compute_approx_summary(Dataset(spark, data_dir).valid_ratings)


def frequent_tags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that make up at least 0.2% of all tag rows, with approximate counts."""
    return sketches.find_frequent_tags(Dataset(spark, data_dir).tags)
