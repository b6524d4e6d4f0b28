"""Recommendation queries backed by the serving model's user and movie vectors."""

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.jobs.training import STORED_LIST_LENGTH
from ratingscope.operators import recommending, serving, shelves
from ratingscope.operators.catalogue import enrich_lists_with_metadata, with_metadata
from ratingscope.sources.artifacts import LIST_ORDER, publish_artifact
from ratingscope.sources.scratch import create_scratch_folder


def recommend_all_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 100 recommendations for each user and return the artifact."""
    data = Dataset(spark, data_dir)
    top_n = data.model.recommend(STORED_LIST_LENGTH)
    recs = enrich_lists_with_metadata(top_n, data.meta, sorted_by=LIST_ORDER)
    return publish_artifact(
        recs, out_dir or create_scratch_folder(spark), "user_topn", lists_sorted=True
    )


def recommend_all_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10 movies, scoring only a candidate set."""
    model = Dataset(spark, data_dir).model
    return recommending.recommend_approx(model.users, model.movies)


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies, excluding those they have already rated."""
    data = Dataset(spark, data_dir)
    return data.model.recommend(10, exclude=data.valid_ratings)


def filtered_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendation requests from each user's top 100 movies only, with metadata."""
    data = Dataset(spark, data_dir)
    return serving.filter_recommendations(
        data.requests, _recommend_for_requested_users(data, data.requests)
    )


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve personalized recommendations, falling back to popular movies when none match."""
    data = Dataset(spark, data_dir)
    recs = _recommend_for_requested_users(data, serving.trim_user_ids(data.requests))
    popularity = with_metadata(data.popularity, data.meta)
    return serving.recommend_with_fallback(data.requests, recs, popularity)


def home_page_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each visitor's popular, personalized and watchlist shelves, with titles and posters."""
    data = Dataset(spark, data_dir)
    return shelves.home_page_shelves(
        data.feedback, data.popularity, data.model, data.movies, data.posters
    )


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 users with a vector or feedback, in natural sort order."""
    data = Dataset(spark, data_dir)
    model_users = data.table("user_vectors").selectExpr("string(user_id) AS user_id")
    return serving.list_users(model_users.union(data.feedback.select("user_id")))


def normalize_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the movie vectors so that dot products equal cosine similarities."""
    return recommending.normalize_vectors(Dataset(spark, data_dir).movie_vectors)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for movies similar to a given movie."""
    data = Dataset(spark, data_dir)
    return serving.similar(data.requests, data.movie_vectors, data.meta)


def similar_movies_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest neighbours of each movie."""
    data = Dataset(spark, data_dir)
    neighbours = recommending.find_similar_movies(
        data.movie_vectors, data.movie_vectors
    )
    return with_metadata(neighbours, data.meta)


def similar_movies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours of each movie, searching only nearby clusters."""
    return recommending.find_similar_movies_approx(
        Dataset(spark, data_dir).movie_vectors
    )


def _recommend_for_requested_users(data: Dataset, requests: DataFrame) -> DataFrame:
    """Compute the top-N lists that would be stored, scoring only the users in `requests`."""
    requested_users = serving.filter_by_requested_ids(
        data.model.users, "user_id", serving.filter_by_route(requests, "user_recs")
    )
    recs = recommending.recommend(
        requested_users, data.model.movies, STORED_LIST_LENGTH
    )
    return enrich_lists_with_metadata(recs, data.meta)
