"""Batch serving of request tables, with one function per route.

Each function filters `requests` to its own route. Results are computed once per distinct user,
movie or search and joined back, so duplicate requests cost little more than their output rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.genres import GenreFilterMode
from ratingscope.functions.posters import DEFAULT_IMAGE_HOST, poster_path, poster_url
from ratingscope.functions.text import natural_sort_keys, split_trimmed
from ratingscope.functions.titles import is_in_year_range
from ratingscope.operators import recommending
from ratingscope.operators.catalogue import (
    enrich_lists_with_metadata,
    genre_vocabulary,
    with_metadata,
)
from ratingscope.operators.catalogue_search import search_catalogue
from ratingscope.operators.ranking import (
    explode_ranked,
    collect_ranked_list,
    top_n_rows,
)
from ratingscope.operators.skew import (
    join_responses,
    join_top_n_responses,
    bloom_filter_by_key,
    lookup_join,
)
from ratingscope.schemas import METADATA_COLUMNS
from ratingscope.sources.scratch import materialize
from ratingscope.sources.sizes import is_large

# Result limit per route when a request does not specify `top_n`.
DEFAULT_TOP_N_BY_ROUTE = {"user_recs": 10, "similar": 10, "popular": 10, "browse": 50}
GENRE_PAGE_SIZE = 200


def filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the requests for `route`, filling null `top_n` values with the route's default."""
    top_n = F.coalesce("top_n", F.lit(DEFAULT_TOP_N_BY_ROUTE.get(route)))
    return requests.filter(F.col("route") == route).withColumn("top_n", top_n)


def trim_user_ids(requests: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from manually entered user ids."""
    return requests.withColumn("user_id", F.trim("user_id"))


def filter_by_requested_ids(df: DataFrame, key: str, requested: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `key` appears in `requested`, comparing keys as strings."""
    ids = requested.select(_cast_to_string(key, "_wanted")).distinct()
    string_key = F.col(key).cast("string")
    if is_large(df):
        df = bloom_filter_by_key(df, string_key, ids)
    return df.join(ids, string_key == F.col("_wanted"), "left_semi")


def find_unmatched_ids(df: DataFrame, key: str, requested: DataFrame) -> DataFrame:
    """Return the distinct non-null `key` values in `requested` missing from `df`, as strings."""
    ids = requested.select(_cast_to_string(key)).dropna().distinct()
    return ids.join(df.select(_cast_to_string(key)), key, "left_anti")


def browse(
    requests: DataFrame, metadata: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Search the catalogue by genre, year range and title, ranking unrated movies last."""
    movies = _with_pop_score(metadata, popularity)
    return search_catalogue(
        filter_by_route(requests, "browse"),
        "request_id",
        movies,
        GenreFilterMode.CATALOGUE,
    )


def popular(requests: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the most rated movies, overall or by genre. `popularity` must include metadata."""
    return _build_popular_lists(filter_by_route(requests, "popular"), popularity)


def build_genre_pages(
    metadata: DataFrame, popularity: DataFrame, n: int = GENRE_PAGE_SIZE
) -> DataFrame:
    """Precompute the browse results for each genre in the catalogue."""
    queries = genre_vocabulary(metadata).withColumns(
        {"genre_terms": F.col("genre"), "top_n": F.lit(n)}
    )
    return search_catalogue(
        queries,
        "genre",
        _with_pop_score(metadata, popularity),
        GenreFilterMode.CATALOGUE,
    )


def filter_recommendations(requests: DataFrame, user_topn: DataFrame) -> DataFrame:
    """Filter precomputed recommendations by genre and year; results may be short or empty."""
    with_recs = _with_filtered_recommendations(requests, user_topn, METADATA_COLUMNS)
    return explode_ranked(with_recs, "picks", "request_id")


def recommend_with_fallback(
    requests: DataFrame, user_topn: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return filtered personal recommendations, or popular movies of the same genres if empty.

    `source` indicates which was used. Short personal lists are not padded. The fallback is scored
    by rating count and ignores year bounds.
    """
    filter_cols = ("genres", "release_year")
    with_recs = _with_filtered_recommendations(
        trim_user_ids(requests), user_topn, filter_cols
    )
    scores = F.transform("picks", lambda rec: rec.dropFields(*filter_cols))
    with_recs = materialize(with_recs.withColumn("picks", scores))
    personal = explode_ranked(with_recs, "picks", "request_id").withColumn(
        "source", F.lit("personal")
    )
    without_recs = with_recs.filter(F.col("picks").isNull() | (F.size("picks") == 0))
    fallback = _build_popular_lists(without_recs, popularity).selectExpr(
        "request_id",
        "rank",
        "movie_id",
        "double(pop_score) AS score",
        "'popular' AS source",
    )
    return personal.unionByName(fallback)


def similar(
    requests: DataFrame, movie_vectors: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return movies similar to each requested movie, or no rows if it has no vector."""
    route_requests = filter_by_route(requests, "similar").selectExpr(
        "request_id", "movie_id AS asked", "top_n"
    )
    max_top_n = route_requests.groupBy("asked").agg(F.max("top_n").alias("longest"))
    queries = movie_vectors.join(
        max_top_n, F.col("movie_id").cast("string") == F.col("asked")
    )
    neighbours = recommending.find_similar_movies(
        queries, movie_vectors, F.col("longest")
    )
    responses = with_metadata(neighbours, metadata).select(
        "*", _cast_to_string("query_movie_id", "asked")
    )
    joined = join_top_n_responses(route_requests, "request_id", responses, "asked")
    return joined.select("request_id", "rank", "movie_id", "score", *METADATA_COLUMNS)


def get_movies_by_ids(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the requested movies numbered in request order, keeping duplicate and unknown ids."""
    ids = F.posexplode(split_trimmed("movie_ids")).alias("place", "movie_id")
    requested = filter_by_route(requests, "by_ids").select("request_id", ids)
    return enrich_lists_with_metadata(
        requested.selectExpr("request_id", "place + 1 AS ordinal", "movie_id"), metadata
    )


def poster_paths(posters: DataFrame) -> DataFrame:
    """Extract `poster_path` from cached posters, dropping those without a valid path."""
    return posters.select(
        "movie_id", poster_path(F.col("poster")).alias("poster_path")
    ).dropna()


def get_poster_urls(
    requests: DataFrame, posters: DataFrame, host: str = DEFAULT_IMAGE_HOST
) -> DataFrame:
    """Return the image `url` for each distinct requested movie that has a poster."""
    ids = F.explode(F.array_distinct(split_trimmed("movie_ids"))).alias("movie_id")
    requested = filter_by_route(requests, "posters").select(
        "request_id", "poster_size", ids
    )
    url = poster_url(F.col("poster_path"), F.col("poster_size"), host).alias("url")
    with_posters = lookup_join(requested, poster_paths(posters), "movie_id")
    return with_posters.select("request_id", "movie_id", url)


def list_users(users: DataFrame, n: int = 200) -> DataFrame:
    """Return the first `n` distinct `user_id`s in natural sort order, numbered by `ordinal`."""
    ids = users.select(_cast_to_string("user_id")).dropna().distinct()
    return top_n_rows(ids, natural_sort_keys(F.col("user_id")), n, "ordinal").select(
        "ordinal", "user_id"
    )


def _with_filtered_recommendations(
    requests: DataFrame, user_topn: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Attach each request's filtered recommendations as `picks`, null if the user has no list.

    Precomputed lists are short, so each is joined as a single array and filtered in place. This
    avoids shuffling or sorting rows per request.
    """
    filter_mode = GenreFilterMode.LISTS
    route_requests = filter_by_route(requests, "user_recs")
    entries = collect_ranked_list("movie_id", "score", *metadata_cols).alias("entries")
    # Cast the id to string first so that the semi join and the aggregation share one shuffle.
    with_string_ids = user_topn.withColumn("user_id", F.col("user_id").cast("string"))
    user_recs = (
        filter_by_requested_ids(with_string_ids, "user_id", route_requests)
        .groupBy("user_id")
        .agg(entries)
    )

    def matches_filters(entry: Column) -> Column:
        in_year_range = is_in_year_range(
            entry["release_year"], F.col("year_from"), F.col("year_to")
        )
        return in_year_range & filter_mode.passes(
            entry["genres"], F.col("genre_filter")
        )

    parsed = route_requests.withColumn("genre_filter", filter_mode.parse("genre_terms"))
    has_no_filters = F.expr(
        "genre_terms IS NULL AND year_from IS NULL AND year_to IS NULL"
    )
    matching_recs = F.when(has_no_filters, F.col("entries")).otherwise(
        F.filter("entries", matches_filters)
    )
    top_recs = F.slice(matching_recs, 1, F.greatest("top_n", F.lit(0))).alias("picks")
    joined = join_responses(
        parsed, "request_id", user_recs, "user_id", "left", stored=True
    )
    return joined.select("request_id", "genre_terms", "top_n", top_recs)


def _build_popular_lists(requests: DataFrame, popularity: DataFrame) -> DataFrame:
    genre_queries = requests.select("request_id", "top_n", "genre_terms")
    movies = popularity.select("movie_id", "pop_score", *METADATA_COLUMNS)
    return search_catalogue(genre_queries, "request_id", movies, GenreFilterMode.LISTS)


def _with_pop_score(metadata: DataFrame, popularity: DataFrame) -> DataFrame:
    return with_metadata(metadata, popularity, ["pop_score"])


def _cast_to_string(column: str, alias: str | None = None) -> Column:
    return F.col(column).cast("string").alias(alias or column)
