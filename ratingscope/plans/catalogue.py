"""Queries that publish, rank and search the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.operators import catalogue, popularity, serving
from ratingscope.operators.catalogue import with_metadata
from ratingscope.sources.artifacts import publish_artifact
from ratingscope.sources.poster_cache import (
    POSTER_CACHE,
    load_poster_cache,
    save_poster_cache,
)
from ratingscope.sources.scratch import create_scratch_folder


def publish_movies_meta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_existing: bool = False,
) -> DataFrame:
    """Publish the catalogue with release years as one file, and return the artifact."""
    meta = Dataset(spark, data_dir).meta
    target_dir = out_dir or create_scratch_folder(spark)
    return publish_artifact(
        meta, target_dir, "movies_meta", keep_existing=keep_existing
    )


def publish_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each rated movie's rating count with its metadata, and return the artifact."""
    dataset = Dataset(spark, data_dir)
    enriched_popularity = with_metadata(dataset.popularity, dataset.meta)
    return publish_artifact(
        enriched_popularity, out_dir or create_scratch_folder(spark), "popularity"
    )


def weighted_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the movies with 50 or more ratings by rating count times mean rating."""
    dataset = Dataset(spark, data_dir)
    return with_metadata(
        popularity.rank_by_weighted_popularity(dataset.valid_ratings), dataset.meta
    )


def cold_start_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 movies that active users rate often and highly, to show to new users."""
    dataset = Dataset(spark, data_dir)
    return popularity.build_cold_start_list(dataset.dense_ratings, dataset.movies)


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most rated movies for each request, overall or filtered by genre."""
    dataset = Dataset(spark, data_dir)
    return serving.popular(
        dataset.requests, with_metadata(dataset.popularity, dataset.meta)
    )


def browse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies matching each request's genre, year and title filters, most rated first."""
    dataset = Dataset(spark, data_dir)
    return serving.browse(dataset.requests, dataset.meta, dataset.popularity)


def genre_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most rated movies per genre."""
    dataset = Dataset(spark, data_dir)
    pages = serving.build_genre_pages(dataset.meta, dataset.popularity)
    return pages.select("genre", "rank", "movie_id", "title", "pop_score")


def movies_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the movies in each request's id list, preserving list order."""
    dataset = Dataset(spark, data_dir)
    return serving.get_movies_by_ids(dataset.requests, dataset.meta)


def poster_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the poster cache file and use it to look up the requested poster URLs."""
    dataset = Dataset(spark, data_dir)
    cache_file = f"{create_scratch_folder(spark)}/{POSTER_CACHE}"
    save_poster_cache(dataset.posters, cache_file)
    return serving.get_poster_urls(
        dataset.requests, load_poster_cache(spark, cache_file)
    )


def genre_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's genres as a menu, deduplicated case-insensitively."""
    return catalogue.genre_menu(
        catalogue.genre_vocabulary(Dataset(spark, data_dir).movies)
    )


def release_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and full list of release years for the year filter."""
    return catalogue.year_range(Dataset(spark, data_dir).meta)
