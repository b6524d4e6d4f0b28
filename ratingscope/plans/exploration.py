"""Exploratory queries over the fact table of user-movie pairs with both a rating and a tag."""

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.jobs.exploration import run_exploration
from ratingscope.operators import facts, statistics
from ratingscope.sources.scratch import checkpoint, materialize, create_scratch_folder


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit, summary, clustering, random forest and genre rule metrics in long form."""
    return run_exploration(spark, data_dir, create_scratch_folder(spark))


def exploration_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fact counts and mean ratings by genre, decade and genre, title, year and tag."""
    data = Dataset(spark, data_dir)
    facts_df = materialize(data.facts)
    stats = checkpoint(facts.movie_stats(facts_df, data.parsed_movies))
    return statistics.compute_breakdowns(stats, facts.fact_tags(facts_df, data.tags))


def parse_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse movies titled `Name (year)` into a clean title, release year and genre list."""
    return Dataset(spark, data_dir).parsed_movies


def tagged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with their rating, movie attributes and the user's tags."""
    data = Dataset(spark, data_dir)
    return facts.build_tagged_ratings(data.ratings, data.tags, data.parsed_movies)


def rated_tag_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag row that matches a fact row, with the same user's rating of the movie."""
    data = Dataset(spark, data_dir)
    return facts.rated_tag_applications(data.ratings, data.tags, data.parsed_movies)


def describe_rating_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max of rating and release year in the fact table."""
    return statistics.describe(Dataset(spark, data_dir).facts)


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier count for ratings in the fact table."""
    return statistics.compute_box_stats(Dataset(spark, data_dir).facts)


def release_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows in 40 equal-width release year bins."""
    return statistics.year_histogram(Dataset(spark, data_dir).movie_stats)


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by fact count and by mean rating."""
    return statistics.genre_ratings(Dataset(spark, data_dir).movie_stats)


def genre_decade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per release decade for the top 10 genres by fact count."""
    by_genre_decade = statistics.aggregate_by_genre_decade(
        Dataset(spark, data_dir).movie_stats
    )
    return statistics.get_top_genre_trends(by_genre_decade)


def rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per release year with a centred five-row rolling average."""
    by_year = statistics.rating_by_year(Dataset(spark, data_dir).movie_stats)
    return statistics.add_rolling_avg_rating(by_year)


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by fact count; remakes sharing a title are grouped together."""
    return statistics.most_rated_titles(Dataset(spark, data_dir).movie_stats)


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by mean rating among those with more than 500 fact rows."""
    return statistics.top_rated_movies(Dataset(spark, data_dir).movie_stats)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per tag."""
    data = Dataset(spark, data_dir)
    return statistics.aggregate_by_tag(facts.fact_tags(data.facts, data.tags)).drop(
        "avg_rating"
    )
