"""Tests comparing query output on a small synthetic dataset with hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from ratingscope.plans.catalogue import cold_start_list
from ratingscope.plans.registry import discover_queries
from tests.helpers import collect_sorted_rows, run_concurrently, write_tables

FEBRUARY_START_SECONDS = 31 * 86_400
SAVED_AT = datetime(2024, 1, 3, tzinfo=UTC)
FIRST, THIRTIETH, LAST = (date(2024, 1, day) for day in (1, 30, 31))
NO_GENRE = "(no genres listed)"

MOVIES = [
    (1, "Alpha (1960)", "Drama|Comedy"),
    (2, "Beta (1961)", "Drama"),
    (3, "Gamma (1980)", "Comedy|War"),
    (4, "Delta (1999)", NO_GENRE),
    (5, "Omega (2000)", "Drama|Comedy"),
    (6, "Untitled", "drama, Zombie"),
    (7, "Early (1899)", None),
]
TAGGED_RATINGS = [
    *[
        (1, 1, 4.0, 0),
        (1, 2, 3.0, FEBRUARY_START_SECONDS - 1),
        (1, 3, 4.0, FEBRUARY_START_SECONDS),
    ],
    *[
        (2, 1, 4.0, FEBRUARY_START_SECONDS),
        (2, 4, 1.5, None),
        (2, 5, 5.0, FEBRUARY_START_SECONDS),
    ],
    *[(3, 2, 1.0, 0), (3, 3, 3.0, 0), (3, 5, 4.0, 0)],
]
TABLES = {
    "movies": MOVIES,
    "ratings": [*TAGGED_RATINGS, (3, 2, 0.5, 0), (4, 9, 4.25, 0), (None, 1, 3.0, 0)],
    "movie_tags": [
        *((user_id, movie_id, "seen", 0) for user_id, movie_id, _, _ in TAGGED_RATINGS),
        (4, 9, None, 0),
    ],
    "movie_links": [(1, "01", None), (2, "02", "2"), (8, "08", "8")],
    "user_vectors": [(1, [1.0, 0.0])],
    "movie_vectors": [(1, [1.0, 0.0]), (3, [2.0, 0.0]), (6, [1.0, 5.0])],
    "posters": [("6", "https://images.example/t/p/w92/six.jpg"), ("3", "three.jpg")],
    "feedback": [
        (FIRST, SAVED_AT, "1", "6", "list"),
        (FIRST, SAVED_AT, "1", "3", "list"),
        (FIRST, SAVED_AT, "1", "3", "unlist"),
        (FIRST, None, "1", "01", "list"),
        (THIRTIETH, SAVED_AT, None, "4", "click"),
        (LAST, SAVED_AT, None, "5", "like"),
    ],
}


def make_ranked_rows(*keys, entries):
    return [(*keys, rank, *entry) for rank, entry in enumerate(entries, start=1)]


def make_count_rows(section, counts):
    return make_ranked_rows(
        section, entries=[(label, n, None) for label, n in counts.items()]
    )


def make_shelf_rows(shelf_name, *movie_ids):
    titles = {str(movie_id): title for movie_id, title, _ in MOVIES}
    return make_ranked_rows(
        "1",
        shelf_name,
        entries=[(m, titles.get(m), {"6": "/six.jpg"}.get(m)) for m in movie_ids],
    )


def make_chart_rows(day, movie_ids, scores):
    return make_ranked_rows(day, entries=zip(movie_ids.split(), scores, strict=True))


EXPECTED = {
    "audit_dataset": [
        ("links_incomplete", 1),
        ("links_unknown_movie", 1),
        ("movies_unused", 2),
        ("movies_without_link", 5),
        ("movies_without_year", 1),
        ("ratings_incomplete", 2),
        ("ratings_off_scale", 1),
        ("ratings_repeated", 1),
        ("ratings_unknown_movie", 1),
        ("tags_incomplete", 1),
        ("tags_unknown_movie", 1),
        ("users_under_20", 4),
    ],
    "analytics_dashboard": [
        ("totals", 1, "movies", 7, None),
        ("totals", 2, "ratings", 11, 3.113636),
        ("totals", 3, "users", 4, None),
        *make_count_rows(
            "top_genres", {"Comedy": 3, "Drama": 3, "War": 1, "drama, Zombie": 1}
        ),
        *make_count_rows(
            "rating_distribution",
            {"0.5": 1, "1.0": 1, "1.5": 1, "3.0": 2, "4.0": 4, "4.25": 1, "5.0": 1},
        ),
        *make_count_rows(
            "movies_by_year", {"1960": 1, "1961": 1, "1980": 1, "1999": 1, "2000": 1}
        ),
        ("top_movies", 1, "Beta (1961)", 3, 1.5),
        ("top_movies", 2, "Omega (2000)", 2, 4.5),
        ("top_movies", 3, "Alpha (1960)", 2, 4.0),
        ("top_movies", 4, "Gamma (1980)", 2, 3.5),
        ("top_movies", 5, "Movie 9", 1, 4.25),
        ("top_movies", 6, "Delta (1999)", 1, 1.5),
        *make_count_rows("top_users", {"3": 4, "1": 3, "2": 3, "4": 1}),
        *make_count_rows("monthly_activity", {"1970-01": 7, "1970-02": 3}),
    ],
    # The rating 1.5 lies exactly on the lower outlier fence (Q1 - 1.5 * IQR).
    "rating_box_stats": [(3.0, 4.0, 4.0, 1.5, 5.0, 1)],
    "release_year_histogram": [
        (1, 1960.0, 1961.0, 2),
        (2, 1961.0, 1962.0, 2),
        (21, 1980.0, 1981.0, 2),
        (40, 1999.0, 2000.0, 3),
    ],
    "rating_by_release_year": [
        (1960, 4.0, None),
        (1961, 2.0, None),
        (1980, 3.5, 3.1),
        (1999, 1.5, None),
        (2000, 4.5, None),
    ],
    "genre_ratings": [
        ("Comedy", 6, 4.0, 1, 1, 3.5),
        ("Drama", 6, 3.5, 2, 2, 3.5),
        ("War", 2, 3.5, 3, 3, 3.5),
        (NO_GENRE, 1, 1.5, 4, 4, 3.5),
    ],
    "genre_rule_matrix": [
        *[
            ("Comedy", "Comedy", None),
            ("Comedy", "Drama", 0.666667),
            ("Comedy", "War", 0.333333),
        ],
        *[
            ("Drama", "Comedy", 0.666667),
            ("Drama", "Drama", None),
            ("Drama", "War", None),
        ],
        *[("War", "Comedy", 1.0), ("War", "Drama", None), ("War", "War", None)],
    ],
    "genre_menu": [
        ("Comedy", 1, ["Comedy"]),
        ("Drama", 2, ["Drama", "drama"]),
        ("War", 3, ["War"]),
        ("Zombie", 4, ["Zombie"]),
        (NO_GENRE, 5, [NO_GENRE]),
    ],
    "home_page_shelves": [
        *make_shelf_rows("popular", "2", "1", "3", "5", "4", "9"),
        *make_shelf_rows("for_you", "3", "1", "6"),
        *make_shelf_rows("my_list", "01", "6"),
    ],
    "recent_movies": [
        ("1", 1, "3", "Gamma (1980)", "Comedy|War", 1980),
        ("1", 2, "6", "Untitled", "drama, Zombie", None),
        ("1", 3, "01", None, None, None),
    ],
    "personalization_diff": [(1, 3, 1)],
    # Save events from January 1 are inside the lookback window on January 30, but not January 31.
    "trending_daily_backfill": [
        *make_chart_rows(FIRST, "3 6 2 1 5 01 4 9", [0.9, 0.8, 0.2, 0.1, 0.1, 0, 0, 0]),
        *make_chart_rows(
            THIRTIETH, "01 3 2 6 1 5 4 9", [0.8, 0.3, 0.2, 0.2, 0.1, 0.1, 0, 0]
        ),
        *make_chart_rows(LAST, "2 1 3 5 4 9", [0.2, 0.1, 0.1, 0.1, 0, 0]),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = discover_queries()
    return run_concurrently(
        lambda name: queries[name](spark, data_dir).collect(), EXPECTED
    )


def test_cold_start_thresholds_are_inclusive_and_count_only_active_users(
    spark, tmp_path
):
    rating_specs = [
        (2, 100, 4.0),
        (1, 100, 3.5),
        (3, 100, 3.0),
        (4, 99, 5.0),
        (9, 120, 5.0),
    ]
    ratings = [
        (n % 5, movie_id, rating, 0)
        for movie_id, count, rating in rating_specs
        for n in range(count)
    ]
    data_dir = write_tables(
        tmp_path, movies=MOVIES, ratings=[*ratings, (77, 4, 5.0, 0)]
    )
    assert collect_sorted_rows(cold_start_list(spark, data_dir)) == [
        (1, 1, 100, 3.5, "Alpha (1960)", "Drama|Comedy"),
        (2, 2, 100, 4.0, "Beta (1961)", "Drama"),
    ]
