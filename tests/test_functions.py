"""Unit tests for the column expressions."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingscope.functions import posters, ratings, text, times, titles, vectors
from ratingscope.functions.genres import GenreFilterMode
from ratingscope.functions.json_objects import extract_string_fields
from ratingscope.session import session_settings
from ratingscope.sources.tables import create_local_dataframe


def evaluate(spark, expression, values, data_type="string"):
    """Apply `expression` to a column `x` containing `values` and collect the results."""
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_extracts_years_and_cleans_titles(spark):
    def parse_title(title):
        return F.struct(
            titles.extract_trailing_year(title),
            titles.first_year(title),
            titles.clean_title(title),
        )

    cases = {
        "Alpha (1995)": (1995, 1995, "Alpha"),
        "Alpha": (None, None, ""),
        "Alpha (1999) ": (None, 1999, ""),
        "Alpha (1999)\n": (None, 1999, ""),
        "Alpha (1984) (2006)": (2006, 1984, "Alpha (1984)"),
        "Alpha(2001)": (2001, 2001, ""),
        "Alpha (２００１)": (None, None, ""),
        None: (None, None, None),
    }
    assert_expression_results(spark, parse_title, cases)


def test_null_year_matches_only_unbounded_range(spark):
    def check_year_ranges(year):
        bounds = [(None, None), (1990, None), (None, 2000), (1995, 1995), (2000, 1990)]
        return F.array(
            *(
                titles.is_in_year_range(year, F.lit(low), F.lit(high))
                for low, high in bounds
            )
        )

    cases = {
        None: [True, False, False, False, False],
        1995: [True, True, True, True, False],
    }
    assert_expression_results(spark, check_year_ranges, cases, "int")


@pytest.mark.parametrize(
    ("rule", "terms", "passing"),
    [
        (GenreFilterMode.LISTS, "Sci", ["Sci-Fi"]),
        (GenreFilterMode.LISTS, "sci", []),
        (
            GenreFilterMode.LISTS,
            " , ",
            ["Sci-Fi", "Canone", "(no genres listed)", " ", None],
        ),
        (GenreFilterMode.LISTS, "none", ["Canone", " ", None]),
        (GenreFilterMode.CATALOGUE, "none", ["(no genres listed)", " ", None]),
        (
            GenreFilterMode.CATALOGUE,
            "NONE, Fi ",
            ["Sci-Fi", "(no genres listed)", " ", None],
        ),
    ],
)
def test_genre_filter_modes(spark, rule, terms, passing):
    genres = ["Sci-Fi", "Canone", "(no genres listed)", " ", None]
    actual = evaluate(spark, lambda x: rule.passes(x, rule.parse(F.lit(terms))), genres)
    assert actual == [genre in passing for genre in genres]


def test_natural_sort_order(spark):
    expected = ["0", "002", " 2", "2", "10", "9" * 50, "", "-1", "u1"]
    df = create_local_dataframe(
        spark, [(value,) for value in reversed(expected)], "x string"
    )
    assert [
        row.x for row in df.orderBy(*text.natural_sort_keys(F.col("x"))).collect()
    ] == expected


def test_numeric_parsing_is_strict(spark):
    assert_expression_results(
        spark,
        text.parse_integer,
        {" +7 ": 7, "007": 7, "7.0": None, str(2**63): None, "": None},
    )
    cases = {
        "-3.5": -3.5,
        " 4 ": 4.0,
        "1e3": None,
        "NaN": None,
        "4d": None,
        "9" * 400: None,
    }
    assert_expression_results(spark, text.parse_decimal, cases)


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    noon_micros = int(datetime(2024, 2, 20, 12, tzinfo=UTC).timestamp()) * 10**6
    cases = {
        "2024-02-20T12:00:00": noon_micros,
        "2024-02-20T12:00:00.5Z": noon_micros + 500_000,
        "2024-02-20T11:30:00-00:30": noon_micros,
        "2024-02-21T11:00:00+23:00": noon_micros,
        "2024-02-30T12:00:00": None,
        "2024-02-20 12:00:00": None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_expression_results(
            spark, lambda x: F.unix_micros(times.parse_iso_time(x)), cases
        )
        date_cases = {-1: "1969-12-31", 86_399: "1970-01-01"}
        assert_expression_results(
            spark,
            lambda x: times.epoch_seconds_to_date(x).cast("string"),
            date_cases,
            "bigint",
        )


def test_decay_halves_each_half_life_and_is_uncapped(spark):
    half_life_seconds = 14 * times.SECONDS_PER_DAY
    ages = [0, None, half_life_seconds, -half_life_seconds, -1000 * half_life_seconds]
    weights = evaluate(spark, lambda x: times.decay(x, 14), ages, "bigint")
    assert weights == [1.0, 1.0, 0.5, 2.0, 2.0**1000]


def test_extracts_poster_paths(spark):
    cases = {
        "/a.jpg": "/a.jpg",
        "https://x.example/t/p/w92/t/p/w500/b.jpg": "/t/p/w500/b.jpg",
        "https://x.example/t/p/w500/": None,
        "https://x.example/b.jpg": None,
        "junk": None,
    }
    assert_expression_results(spark, posters.poster_path, cases)


def test_rating_class_lower_bounds_are_exclusive(spark):
    assert_expression_results(
        spark, ratings.rating_class, {3.0: 0, 3.01: 1, 4.0: 1, 4.01: 2}, "double"
    )


def test_dot_product_and_cosine_similarity(spark):
    pairs = [
        ([3.0, 4.0], [6.0, 8.0]),
        ([3.0, 4.0], [0.0, 0.0]),
        ([1.0, 0.0], [-1.0, 0.0]),
    ]
    df = create_local_dataframe(spark, pairs, "a array<float>, b array<float>")
    result_df = df.select(
        vectors.dot("a", "b"), vectors.dot("a", "b", 2), vectors.cosine("a", "b")
    )
    assert result_df.collect() == [(50, 50, 1), (0, 0, 0), (-1, -1, -1)]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False)
    | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from("aAb"), inner),
    max_leaves=4,
)


@st.composite
def nearly_json(draw):
    """Generate synthetic JSON text, deliberately corrupting it about half of the time."""
    original = json.dumps(draw(JSON_VALUES | st.fixed_dictionaries({"a": JSON_VALUES})))
    offset = draw(st.integers(0, len(original)))
    corrupted = (
        original[:offset]
        + draw(st.text("{}[],:\"' 1e", max_size=2))
        + original[offset:]
    )
    return draw(st.sampled_from([original, corrupted]))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(nearly_json(), min_size=40, max_size=40))
def test_json_field_extraction_matches_standard_library(spark, payloads):
    def extract_with_stdlib(payload):
        try:
            value = json.loads(payload, parse_constant=int)
        except ValueError:
            return None
        if isinstance(value, dict):
            return [value["a"] if isinstance(value.get("a"), str) else None]

    payloads += [
        '{"a": "first", "a": "last"}',
        '{"a": 1e999}',
        '{"a": {"b": 1, "b": 2}}',
    ]
    payloads += [
        '{"a": [n1ull]}',
        '{"a": bare}',
        '{"a": "\\x"}',
        '{"b": bare, "a": "x"}',
    ]
    payloads += [
        '{"a": ": "}',
        '{"a":"raw\ttab"}',
        '{"a": "x"}\n',
        '{"a": "x"}\n{"a": "y"}',
    ]
    actual = evaluate(spark, lambda x: extract_string_fields(x, ["a"]), payloads)
    assert actual == [extract_with_stdlib(payload) for payload in payloads]
