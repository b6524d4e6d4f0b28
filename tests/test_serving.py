"""Tests for catalogue filters and serving from stored artifacts."""

import json

import pandas as pd
import pytest
from ratingscope.functions.genres import GenreFilterMode
from ratingscope.jobs.serving import serve_single_request
from ratingscope.operators import (
    catalogue,
    catalogue_search,
    evaluation,
    serving,
    skew,
    statistics,
)
from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.sources.scratch import materialize
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan, collect_sorted_rows


def create_requests_table(spark, *requests):
    columns = TABLE_SCHEMAS["api_requests"].names[1:]
    rows = [
        (request_id, *map(request.get, columns))
        for request_id, request in enumerate(requests)
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["api_requests"])


@pytest.mark.parametrize(
    ("narrow", "options", "expected"),
    [
        (catalogue.filter_genres, {"genre_terms": "Sci, none"}, [1, 3]),
        (catalogue.filter_genres, {"genre_terms": None}, [1, 2, 3]),
        (catalogue.filter_genres, {"genre_terms": "Sci, Drama", "match": "token"}, [2]),
        (catalogue.filter_years, {"year_from": 2000}, [2]),
        (catalogue.filter_years, {"year_to": 1999}, [1]),
        (catalogue.search_titles, {"text": "ÉDGE ("}, [1]),
        (catalogue.search_titles, {"text": "^(édge|b)", "regex": True}, [1, 2]),
        (catalogue.search_titles, {"text": ""}, [1, 2, 3]),
    ],
)
def test_individual_catalogue_filters(spark, narrow, options, expected):
    rows = [(1, "Édge (1999)", "Sci-Fi"), (2, "Beta (2000)", "Drama"), (3, None, None)]
    metadata_df = catalogue.movies_meta(
        create_local_dataframe(spark, rows, TABLE_SCHEMAS["movies"])
    )
    assert [
        movie_id
        for (movie_id,) in collect_sorted_rows(
            narrow(metadata_df, **options), "movie_id"
        )
    ] == expected


def test_tag_aggregation_excludes_stop_words(spark):
    tags_df = create_local_dataframe(
        spark, [("movie", 4.0), ("fun", 3.0)], "tag_text string, rating double"
    )
    assert collect_sorted_rows(statistics.aggregate_by_tag(tags_df, ["movie"])) == [
        ("fun", 1, 3.0)
    ]


def test_precision_and_recall_skip_users_without_relevant_movies(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b"), (3, 1, "a")]
    recommendations_df = create_local_dataframe(
        spark, rows, "user_id int, rank int, movie_id string"
    )
    relevant_df = create_local_dataframe(
        spark, list(zip([1, 1, 1, 1, 2], "aacdc")), "user_id int, movie_id string"
    )
    assert tuple(
        evaluation.precision_recall_at_k(recommendations_df, relevant_df).first()
    ) == (2, 0.25, 1 / 6)


def test_search_prunes_candidates_before_ranking(spark, monkeypatch):
    movies_df = spark.range(3000).selectExpr(
        "id AS movie_id",
        "'Film' AS title",
        "'Drama' AS genres",
        "int(1900 + id % 100) AS release_year",
        "-id AS pop_score",
    )
    year_ranges = [(1900 + start, 1900 + start + start % 37) for start in range(60)]
    bounded_requests = [
        {"route": "browse", "top_n": 5, "year_from": a, "year_to": b}
        for a, b in year_ranges
    ]
    unbounded_request = {
        "route": "browse",
        "top_n": 2**31 - 1,
        "year_from": 1900,
        "year_to": 2**31 - 1,
    }
    captured_candidates = []
    rank_matches = catalogue_search._rank_matches

    def rank_matches_spy(candidates_df, rule):
        captured_candidates.append(materialize(candidates_df))
        return rank_matches(captured_candidates[0], rule)

    monkeypatch.setattr(catalogue_search, "_rank_matches", rank_matches_spy)
    requests_df = create_requests_table(spark, *bounded_requests, unbounded_request)
    result_df = catalogue_search.search_catalogue(
        requests_df, "request_id", movies_df, GenreFilterMode.CATALOGUE
    )
    matching_ids = (
        [m for m in range(3000) if a <= 1900 + m % 100 <= b] for a, b in year_ranges
    )
    expected = [*(ids[:5] for ids in matching_ids), range(3000)]
    assert collect_sorted_rows(result_df, "request_id", "movie_id") == [
        (request_id, movie_id)
        for request_id, ids in enumerate(expected)
        for movie_id in ids
    ]
    counts_df = (
        captured_candidates[0]
        .where("top_n = 5")
        .groupBy("search_id", "span", "first_year")
        .count()
    )
    assert counts_df.where("count > 16").isEmpty() and counts_df.count() < 8 * len(
        bounded_requests
    )
    assert captured_candidates[0].where("top_n > 5").count() == 3000


def test_unbounded_request_does_not_affect_tiers_of_other_requests(spark):
    ranks_df = create_local_dataframe(
        spark, [(n,) for n in (1, 16, 17, 32, 33, 2**31 - 1)], "n int"
    )
    assert [tier for (tier,) in ranks_df.select(skew.tier("n")).collect()] == [
        0,
        0,
        1,
        1,
        2,
        27,
    ]


def test_skewed_join_key_is_salted_above_broadcast_limit(spark, huge):
    movie_ids = [*["17"] * 40, "017", "18", "19", None]
    lists_df = create_local_dataframe(
        spark, list(enumerate(movie_ids)), "request_id long, movie_id string"
    )
    metadata_df = create_local_dataframe(
        spark, [(17, "Hit"), (18, "Flop")], "movie_id long, title string"
    )
    enriched_df = catalogue.enrich_lists_with_metadata(
        lists_df, materialize(metadata_df), ["title"]
    )
    titles = [*["Hit"] * 40, None, "Flop", None, None]
    assert collect_sorted_rows(enriched_df) == list(
        zip(range(len(movie_ids)), movie_ids, titles)
    )
    assert "_salt" in get_physical_plan(enriched_df)
