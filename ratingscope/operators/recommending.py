"""Predictions, recommendations and similar movies from tables of factor vectors.

`users` has `user_id` and `features`; `movies` has `movie_id` and `features`. Both are materialized
tables and may come from an externally trained model. Scores are not clipped to the rating scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.vectors import dot, norm
from ratingscope.operators.approximate_search import (
    RecallTarget,
    find_clustered_neighbours,
    shortlist_search,
)
from ratingscope.operators.ranking import add_row_numbers, top_n_per_group
from ratingscope.operators.skew import lookup_join
from ratingscope.operators.vector_search import find_nearest_items

_USER_COLUMN_MAPPING = {"query_id": "user_id", "item_id": "movie_id"}
_MOVIE_COLUMN_MAPPING = {"query_id": "query_movie_id", "item_id": "movie_id"}


def predict(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, keep_unscored: bool = False
) -> DataFrame:
    """Add a `prediction` for each user-movie pair.

    Rows missing either vector are dropped, or get a null prediction if `keep_unscored` is set.
    """
    how = "left" if keep_unscored else "inner"
    vector_sizes = movies.select(F.size("features")).take(1)
    joined = pairs
    for key, vectors in (("user_id", users), ("movie_id", movies)):
        lookup = vectors.select(key, F.col("features").alias(f"{key}_features"))
        joined = lookup_join(joined, lookup, key, how, sample_from=pairs, stored=True)
    prediction = dot(
        "user_id_features",
        "movie_id_features",
        vector_sizes[0][0] if vector_sizes else None,
    )
    return joined.select(*pairs.columns, prediction.alias("prediction"))


def recommend(
    users: DataFrame, movies: DataFrame, n: int = 10, exclude: DataFrame | None = None
) -> DataFrame:
    """Return each user's top `n` movies by score, omitting the user-movie pairs in `exclude`.

    Each output partition is sorted by `user_id` and `rank`.
    """
    if exclude is not None:
        exclude = exclude.selectExpr("user_id AS query_id", "movie_id AS item_id")
    top_items = find_nearest_items(
        _as_queries(users, "user_id"), _as_items(movies), n, exclude=exclude
    )
    return top_items.withColumnsRenamed(_USER_COLUMN_MAPPING)


def recommend_approx(
    users: DataFrame,
    movies: DataFrame,
    n: int = 10,
    goal: RecallTarget = RecallTarget(),
) -> DataFrame:
    """Approximate `recommend` by scoring only candidates likely to rank in the top `n`."""
    top_items = shortlist_search(
        _as_queries(users, "user_id"), _as_items(movies), n, goal
    )
    return top_items.withColumnsRenamed(_USER_COLUMN_MAPPING)


def find_similar_movies(
    queries: DataFrame, movies: DataFrame, n: int | Column = 10
) -> DataFrame:
    """Return each query movie's `n` nearest `movies` by cosine similarity, excluding itself."""
    queries = _as_queries(queries, "movie_id")
    neighbours = find_nearest_items(
        queries, _as_items(movies), n, cosine=True, skip_self=True
    )
    return neighbours.withColumnsRenamed(_MOVIE_COLUMN_MAPPING)


def find_similar_movies_approx(
    movies: DataFrame, n: int = 10, goal: RecallTarget = RecallTarget()
) -> DataFrame:
    """Approximate `find_similar_movies` for all movies by searching only nearby clusters."""
    return find_clustered_neighbours(_as_items(movies), n, goal).withColumnsRenamed(
        _MOVIE_COLUMN_MAPPING
    )


def normalize_vectors(movies: DataFrame) -> DataFrame:
    """Return each movie's `vector_norm` and `unit_features`; zero vectors stay zero."""
    vector_norm = F.col("vector_norm")
    divisor = F.when(vector_norm > 0, vector_norm).otherwise(1.0)
    unit_vector = F.transform("features", lambda x: x.cast("double") / divisor)
    with_norm = movies.withColumn("vector_norm", norm("features"))
    return with_norm.select(
        "movie_id", "vector_norm", unit_vector.alias("unit_features")
    )


def rank_recommendations(scores: DataFrame, n: int | None = None) -> DataFrame:
    """Rank each user's rows by descending `score`, optionally keeping only the top `n`."""
    order = [F.desc("score"), "movie_id"]
    if n is None:
        return add_row_numbers(scores, order, ["user_id"])
    return top_n_per_group(scores, ["user_id"], order, n)


def _as_queries(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.withColumnRenamed(key, "query_id")


def _as_items(movies: DataFrame) -> DataFrame:
    return movies.selectExpr("movie_id AS item_id", "features")
