"""Common table expressions and fragments shared by the reference SQL (DuckDB dialect).

The reference queries favour clarity over speed, so they may use cross joins and full-table sorts.
"""

VALID_RATINGS_CTE = """valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
)"""

DENSE_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
dense AS (
    SELECT * FROM valid WHERE rated_at IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
        AND count(*) OVER (PARTITION BY movie_id) >= 20
)"""

POPULARITY_CTE = f"""{VALID_RATINGS_CTE},
popularity AS (SELECT movie_id, count(*) AS pop_score FROM valid GROUP BY movie_id)"""

METADATA_CTE = r"""meta AS (
    SELECT *, TRY_CAST(regexp_extract(title, '\((\d{4})\)$', 1) AS INT) AS release_year
    FROM movies
),
meta_by_text AS (SELECT * REPLACE (movie_id::VARCHAR AS movie_id) FROM meta)"""

PARSED_MOVIES_CTE = r"""parsed AS (
    SELECT movie_id,
           regexp_extract(title, '^(.*)[\s\v]\(\d{4}\)$', 1) AS clean_title,
           TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INT) AS release_year,
           string_split(genres, '|') AS genre_list
    FROM movies WHERE trim(clean_title, ' ') <> ''
)"""

FACTS_CTE = f"""{VALID_RATINGS_CTE}, {PARSED_MOVIES_CTE},
pairs AS (
    SELECT user_id, movie_id, max(rating) AS rating
    FROM valid SEMI JOIN movie_tags USING (user_id, movie_id) GROUP BY ALL
),
facts AS (SELECT * FROM pairs JOIN parsed USING (movie_id))"""

DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

RANKED_SCORES_CTE = f"""ranked_scores AS (
    SELECT user_id, movie_id, {DOT_PRODUCT} AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank
    FROM user_vectors u, movie_vectors m
)"""

WATCHLIST_CTE = """saved AS (
    SELECT user_id, movie_id, ts AS listed_at FROM feedback
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND action_name IN ('list', 'unlist')
    QUALIFY action_name = 'list' AND 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, action_name DESC)
)"""

POSTER_PATHS_CTE = """poster_paths AS (
    SELECT movie_id, CASE
        WHEN poster LIKE '/%' THEN poster
        WHEN poster LIKE 'http%' AND contains(poster, '/t/p/') AND contains(rest, '/')
        THEN nullif(rest[strpos(rest, '/'):], '/') END AS poster_path
    FROM (SELECT *, poster[strpos(poster, '/t/p/') + 5:] AS rest FROM posters)
)"""

NO_GENRE_TERMS = """('none', '_none_', 'no genre listed', 'genres not listed',
    '(genres not listed)', '(no genres listed)')"""

YEAR_RANGE_FILTER = """(year_from IS NULL OR coalesce(release_year, 0) >= year_from)
    AND (year_to IS NULL OR coalesce(release_year, 9999) <= year_to)"""


def pieces(expr: str, separator: str = ",") -> str:
    """Build SQL that splits a string expression into a list of trimmed, non-empty tokens."""
    split_expr = f"regexp_split_to_array(coalesce({expr}, ''), '{separator}')"
    return f"[trim(piece, ' ') FOR piece IN {split_expr} IF trim(piece, ' ') <> '']"


def any_term_matches(condition: str) -> str:
    """Build a predicate that is true if `genre_terms` is empty or any `term` meets `condition`."""
    terms = pieces("genre_terms")
    return f"(len({terms}) = 0 OR len([term FOR term IN {terms} IF {condition}]) > 0)"


LIST_GENRE_FILTER = any_term_matches(f"""contains(genres, term)
    OR (lower(term) IN {NO_GENRE_TERMS} AND trim(coalesce(genres, ''), ' ') = '')""")

CATALOGUE_GENRE_FILTER = any_term_matches(f"""CASE WHEN lower(term) IN {NO_GENRE_TERMS}
    THEN trim(coalesce(genres, ''), ' ') = '' OR contains(lower(genres), '(no genres listed)')
    ELSE contains(genres, term) END""")
