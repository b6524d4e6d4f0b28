"""Queries that ingest CSV deliveries from a table of raw text lines."""

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.jobs.ingest import ingest_deliveries
from ratingscope.operators.cleaning import valid_ratings
from ratingscope.sources import csv_files
from ratingscope.sources.scratch import create_scratch_folder


def ingest_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each complete delivery into typed tables and return ingestion counts per file."""
    folder = create_scratch_folder(spark)
    csv_files.unpack_deliveries(
        Dataset(spark, data_dir).table("csv_lines"), f"{folder}/deliveries"
    )
    return ingest_deliveries(spark, f"{folder}/deliveries", f"{folder}/tables")


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered ratings, keeping rows with a parseable user ID, movie ID and rating."""
    return valid_ratings(_read_delivered_csv(spark, data_dir, csv_files.RATINGS_CSV))


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered movie catalogues, preserving commas, quotes and accents in titles."""
    return _read_delivered_csv(spark, data_dir, csv_files.MOVIES_CSV)


def read_tags_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered tags, preserving the original tag text."""
    return _read_delivered_csv(spark, data_dir, csv_files.TAGS_CSV)


def read_links_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered IMDb and TMDB IDs as strings to preserve leading zeros."""
    return _read_delivered_csv(spark, data_dir, csv_files.LINKS_CSV)


def _read_delivered_csv(
    spark: SparkSession, data_dir: str, spec: csv_files.CsvFileSpec
) -> DataFrame:
    folder = f"{create_scratch_folder(spark)}/deliveries"
    csv_files.unpack_deliveries(
        Dataset(spark, data_dir).table("csv_lines"), folder, [spec]
    )
    return csv_files.read_delivered(
        spark, csv_files.list_deliveries(spark, folder), spec
    )
