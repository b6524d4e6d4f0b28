"""Batch job that serves all pending requests from the published artifacts."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.jobs.lookups import LOOKUP_ROUTES, run_lookup
from ratingscope.jobs.training import export_artifacts
from ratingscope.operators import serving
from ratingscope.operators.catalogue import enrich_lists_with_metadata
from ratingscope.operators.factor_model import FactorSettings
from ratingscope.operators.recommending import rank_recommendations
from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.session import run_concurrently
from ratingscope.sources.artifacts import Artifacts, load_artifacts
from ratingscope.sources.poster_cache import POSTER_CACHE, load_poster_cache
from ratingscope.sources.tables import create_local_dataframe, write_table

ROUTES = ("user_recs", "similar", "popular", "browse", "by_ids", "posters")

# Response schema shared by all routes. Columns that do not apply to a route are null.
RESPONSE_COLUMNS = {
    "rank": "int",
    "movie_id": "string",
    "title": "string",
    "genres": "string",
    "release_year": "int",
    "score": "double",
    "source": "string",
    "url": "string",
}


def build_responses(
    requests: DataFrame,
    artifacts: Artifacts,
    posters: DataFrame,
    routes: Sequence[str] = ROUTES,
) -> DataFrame:
    """Build the responses for the given routes, with one row per `request_id` and returned movie.

    `score` is the list's ranking metric: a predicted rating, cosine similarity or rating count.
    """
    movies_meta = artifacts.movies_meta
    popularity = artifacts.popularity

    def get_user_recommendations() -> DataFrame:
        user_topn = artifacts.user_topn
        if "rank" not in user_topn.columns:
            user_topn = rank_recommendations(user_topn)
        recommendations = serving.recommend_with_fallback(
            requests, user_topn, popularity
        )
        return enrich_lists_with_metadata(recommendations, movies_meta)

    handlers = {
        "user_recs": get_user_recommendations,
        "similar": lambda: serving.similar(
            requests, artifacts.item_factors, movies_meta
        ),
        "popular": lambda: serving.popular(requests, popularity),
        "browse": lambda: serving.browse(requests, movies_meta, popularity),
        "by_ids": lambda: serving.get_movies_by_ids(requests, movies_meta),
        "posters": lambda: serving.get_poster_urls(requests, posters),
    }
    responses = run_concurrently(
        requests.sparkSession, *(handlers[route] for route in routes)
    )
    return reduce(DataFrame.union, map(_format_responses, routes, responses))


def serve_single_request(
    spark: SparkSession, artifacts_dir: str, route: str, **parameters: object
) -> DataFrame:
    """Serve a single request. Names in `parameters` must match columns of the requests table.

    Posters and histories are read from the cache file and the log in `artifacts_dir`, if present.
    """
    schema = TABLE_SCHEMAS["api_requests"]
    if unknown := parameters.keys() - schema.names:
        raise TypeError(f"A request has no parameter {', '.join(sorted(unknown))}")
    user_id = parameters.get("user_id")
    if route in LOOKUP_ROUTES:
        lookup_result = run_lookup(
            spark, artifacts_dir, route, user_id, parameters.get("top_n")
        )
        return lookup_result.drop("route").orderBy("ordinal")

    artifacts = load_artifacts(spark, artifacts_dir)
    user_topn = artifacts.user_topn
    # Cast the id to the stored type so the filter is pushed down to the Parquet reader.
    typed_user_id = F.trim(F.lit(user_id).cast("string")).try_cast(
        user_topn.schema["user_id"].dataType
    )
    artifacts = replace(
        artifacts, user_topn=user_topn.filter(user_topn.user_id == typed_user_id)
    )
    request = {"request_id": 1, "route": route, **parameters}
    requests = create_local_dataframe(
        spark, [[request.get(name) for name in schema.names]], schema
    )
    posters = load_poster_cache(spark, f"{artifacts_dir}/{POSTER_CACHE}")
    response = build_responses(requests, artifacts, posters, [route])
    return response.drop("request_id", "route").orderBy("rank", "movie_id")


def serve_requests(
    spark: SparkSession, data_dir: str, artifacts_dir: str, output_path: str
) -> DataFrame:
    """Serve the requests in `data_dir` from stored artifacts, overwriting `output_path`."""
    dataset = Dataset(spark, data_dir)
    artifacts = load_artifacts(spark, artifacts_dir)
    return write_table(
        build_responses(dataset.requests, artifacts, dataset.posters), output_path
    )


def refresh_and_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Retrain, publish the artifacts to `out_dir`, and write responses to `out_dir/answers`."""
    dataset = Dataset(spark, data_dir)
    export_artifacts(
        spark, dataset.path("ratings"), dataset.path("movies"), out_dir, settings
    )
    return serve_requests(spark, data_dir, out_dir, f"{out_dir}/answers")


def _format_responses(route: str, rows: DataFrame) -> DataFrame:
    rows = rows.withColumnsRenamed({"ordinal": "rank", "pop_score": "score"})
    select_exprs = (
        f"CAST({name if name in rows.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in RESPONSE_COLUMNS.items()
    )
    return rows.selectExpr("request_id", f"'{route}' AS route", *select_exprs)
