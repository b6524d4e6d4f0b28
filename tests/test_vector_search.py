"""Tests comparing exact and approximate vector search with a brute-force baseline."""

import math
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingscope.operators import recommending
from ratingscope.operators.approximate_search import RecallTarget
from ratingscope.operators.vector_block import ItemBlock, as_list_array
from ratingscope.operators.vector_search import find_nearest_items
from ratingscope.plans import recommendations
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import as_if_huge, get_physical_plan, collect_sorted_rows


@pytest.fixture(params=["MapInArrow", "FlatMapCoGroupsInArrow"])
def route(request, spark):
    """Run a test with both broadcast and tiled search, yielding the expected plan operator."""
    with nullcontext() if request.param == "MapInArrow" else as_if_huge(spark):
        yield request.param


def table(spark, vectors, id_col, id_type="bigint"):
    return create_local_dataframe(
        spark, list(vectors.items()), f"{id_col} {id_type}, features array<float>"
    )


def generate_integer_vectors(count, seed):
    """Generate short vectors of small integers so that zero vectors and ties are common."""
    matrix = np.random.default_rng(seed).integers(-1, 2, (count, 3)).astype(float)
    return {7 * index - 20: vector.tolist() for index, vector in enumerate(matrix)}


def score(a, b, cosine):
    dot_product = sum(x * y for x, y in zip(a, b))
    norm_product = math.hypot(*a) * math.hypot(*b)
    return (
        dot_product
        if not cosine
        else dot_product / norm_product if norm_product else 0.0
    )


def recall(result_df, queries, items, cosine):
    """Assert each query has ten distinct, sorted results with exact scores; return recall@10."""
    item_ids = np.array(list(items))
    item_matrix = np.array(list(items.values()))
    item_norms = np.linalg.norm(item_matrix, axis=1)
    results_by_query = (
        result_df.toPandas().sort_values("rank").groupby(result_df.columns[0])
    )
    assert set(results_by_query.groups) == set(queries)
    hits = 0
    for query, rows in results_by_query:
        scores = item_matrix @ queries[query]
        if cosine:
            scores /= np.maximum(item_norms * np.linalg.norm(queries[query]), 1e-300)
            scores[item_ids == query] = -np.inf
        scores_by_id = dict(zip(item_ids, scores))
        assert list(rows["rank"]) == list(range(1, 11)) and rows.movie_id.is_unique
        assert np.allclose(
            rows.score,
            [scores_by_id[movie_id] for movie_id in rows.movie_id],
            rtol=0,
            atol=1e-12,
        )
        assert (np.diff(rows.score) <= 1e-9).all()
        hits += (rows.score >= np.sort(scores)[-10] - 1e-9).sum()
    return hits / (10 * len(queries))


def read_vectors(spark, data_dir, table_name):
    return dict(spark.read.parquet(f"{data_dir}/{table_name}.parquet").collect())


@pytest.mark.parametrize("cosine", [False, True])
def test_exact_search_equals_brute_force(spark, route, cosine):
    queries = generate_integer_vectors(40, 1)
    items = generate_integer_vectors(300, 2)
    excluded = {
        (q, i) for q in queries for i in [*items, 5] if (q * i) % 5 == 1 or q == 8
    }
    result_df = find_nearest_items(
        table(spark, queries, "query_id"),
        table(spark, items, "item_id"),
        F.col("query_id") * 2,
        cosine=cosine,
        skip_self=True,
        exclude=create_local_dataframe(
            spark, [*excluded, *excluded], "query_id bigint, item_id bigint"
        ),
    )
    expected = []
    for query, vector in queries.items():
        candidates = [
            item for item in items if item != query and (query, item) not in excluded
        ]
        scores = {item: score(vector, items[item], cosine) for item in candidates}
        ranked = sorted(candidates, key=lambda item: (-round(scores[item], 9), item))
        for rank, item in enumerate(ranked[: max(0, 2 * query)], 1):
            expected.append((query, rank, item, pytest.approx(scores[item])))
    assert route in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == expected


def test_prefilter_keeps_scores_that_differ_only_in_double_precision():
    rng = np.random.default_rng(5)
    scale = np.array([1e15, 1e7, 1e7])
    items = (np.c_[np.ones(2000), rng.random((2000, 2))] * scale).astype(np.float32)
    queries = rng.random((1200, 3)).astype(np.float32)
    scores = sum(np.outer(queries[:, i].astype(float), items[:, i]) for i in range(3))
    ranked_ids = np.argsort(-scores, axis=1, kind="stable")

    block = ItemBlock(
        pa.table({"item_id": range(2000), "features": as_list_array(items)}),
        cosine=False,
    )
    batch = {
        "query_id": range(1200),
        "features": as_list_array(queries),
        "k": [5] * 1200,
        "excluded": as_list_array(ranked_ids[:, :1], np.int64),
    }
    result = pa.Table.from_batches(block.search(pa.record_batch(batch).slice(100)))
    assert result["item_id"].to_pylist() == ranked_ids[100:, 1:6].ravel().tolist()


@pytest.mark.usefixtures("route")
def test_find_similar_movies_supports_string_ids(spark):
    vectors = {"m1": [1.0, 0.0], "m2": [2.0, 0.0], "m3": [0.0, 0.0], "m4": [-1.0, 0.0]}
    movies_df = table(spark, vectors, "movie_id", "string")
    result_df = recommending.find_similar_movies(
        movies_df.where("movie_id = 'm1'"), movies_df
    )
    assert collect_sorted_rows(result_df, "rank", "movie_id", "score") == [
        (1, "m2", 1),
        (2, "m3", 0),
        (3, "m4", -1),
    ]


def test_rank_recommendations_orders_by_score_then_movie_id(spark):
    rows = [(1, 5, 2.0), (1, 4, 2.0), (1, 6, 3.0), (2, 4, 1.0)]
    scores_df = create_local_dataframe(
        spark, rows, "user_id bigint, movie_id bigint, score double"
    )
    columns = ("user_id", "rank", "movie_id")
    expected = [(1, 1, 6), (1, 2, 4), (1, 3, 5), (2, 1, 4)]
    assert (
        collect_sorted_rows(recommending.rank_recommendations(scores_df), *columns)
        == expected
    )
    assert collect_sorted_rows(
        recommending.rank_recommendations(scores_df, 1), *columns
    ) == [(1, 1, 6), (2, 1, 4)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approximate_queries_exceed_90_percent_recall(request, spark, folder):
    folder = request.getfixturevalue(folder)
    users = read_vectors(spark, folder, "user_vectors")
    movies = read_vectors(spark, folder, "movie_vectors")
    recommendations_df = recommendations.recommend_all_users_approx(spark, folder)
    assert recall(recommendations_df, users, movies, False) > 0.9
    assert (
        recall(
            recommendations.similar_movies_approx(spark, folder), movies, movies, True
        )
        > 0.9
    )


def test_falls_back_to_exact_search_when_every_movie_is_a_candidate(spark):
    directions = np.random.default_rng(3).normal(size=(900, 6)).astype(np.float32)
    vectors = dict(
        enumerate((directions / np.linalg.norm(directions, axis=1)[:, None]).tolist())
    )
    result_df = recommending.recommend_approx(
        table(spark, vectors, "user_id"),
        table(spark, vectors, "movie_id"),
        goal=RecallTarget(0.96, 50),
    )
    assert recall(result_df, vectors, vectors, False) == 1


@pytest.mark.usefixtures("huge")
@pytest.mark.parametrize("distinct", [0, 400])
def test_clustered_search_handles_many_duplicate_vectors(spark, distinct):
    random_vectors = (
        np.random.default_rng(4).normal(size=(distinct, 6)).astype(np.float32).tolist()
    )
    vectors = dict(enumerate(random_vectors + [[1.0] * 6] * 300 + [[0.0] * 6] * 50))
    movies_df = table(spark, vectors, "movie_id")
    result_df = recommending.find_similar_movies_approx(
        movies_df, goal=RecallTarget(0.96, 200)
    )
    assert recall(result_df, vectors, vectors, True) > 0.9


@pytest.mark.parametrize(
    "name", ["recommend_all_users_approx", "similar_movies_approx"]
)
def test_approximate_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert getattr(recommendations, name)(spark, empty_dir).count() == 0
