"""DuckDB reference SQL for the exact recommendation queries."""

from ratingscope.plans.shared_sql import (
    DOT_PRODUCT,
    LIST_GENRE_FILTER,
    YEAR_RANGE_FILTER,
    METADATA_CTE,
    POPULARITY_CTE,
    POSTER_PATHS_CTE,
    RANKED_SCORES_CTE,
    WATCHLIST_CTE,
    VALID_RATINGS_CTE,
)

_USER_TOPN_CTE = f"""{RANKED_SCORES_CTE}, {METADATA_CTE},
user_topn AS (
    SELECT user_id, rank, movie_id, score, title, genres, release_year
    FROM ranked_scores LEFT JOIN meta USING (movie_id) WHERE rank <= 100
)"""

_VECTOR_NORMS_CTE = """measured AS (
    SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS vector_norm
    FROM movie_vectors
)"""

_NEIGHBOURS_CTE = f"""{_VECTOR_NORMS_CTE}, {METADATA_CTE},
cosines AS (
    SELECT u.movie_id AS query_movie_id, m.movie_id,
           coalesce({DOT_PRODUCT} / nullif(u.vector_norm * m.vector_norm, 0), 0) AS score
    FROM measured u, measured m WHERE u.movie_id <> m.movie_id
),
neighbours AS (
    SELECT query_movie_id, row_number() OVER (
               PARTITION BY query_movie_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM cosines
)"""


def _build_personalized_query(user_id_expr: str) -> str:
    return f"""
    SELECT request_id, place AS rank, movie_id, score, title, genres, release_year FROM (
        SELECT request_id, t.*,
               row_number() OVER (PARTITION BY request_id ORDER BY t.rank)::INT AS place
        FROM api_requests r JOIN user_topn t ON {user_id_expr} = t.user_id::VARCHAR
        WHERE route = 'user_recs' AND {YEAR_RANGE_FILTER} AND {LIST_GENRE_FILTER}
        QUALIFY place <= coalesce(top_n, 10)
    )"""


RECOMMEND_ALL_USERS = f"WITH {_USER_TOPN_CTE} SELECT * FROM user_topn"

RECOMMEND_UNSEEN_MOVIES = f"""
WITH {VALID_RATINGS_CTE}, {RANKED_SCORES_CTE}
SELECT user_id, place AS rank, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS place
    FROM ranked_scores ANTI JOIN valid USING (user_id, movie_id) QUALIFY place <= 10
)
"""

FILTERED_RECOMMENDATIONS = (
    f"WITH {_USER_TOPN_CTE} {_build_personalized_query('r.user_id')}"
)

SERVE_RECOMMENDATIONS = f"""
WITH {_USER_TOPN_CTE}, {POPULARITY_CTE},
personal AS ({_build_personalized_query("trim(r.user_id, ' ')")})
SELECT request_id, rank, movie_id, score, 'personal' AS source FROM personal
UNION ALL
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY pop_score DESC, m.movie_id)::INT AS rank,
       m.movie_id, pop_score, 'popular'
FROM api_requests ANTI JOIN personal USING (request_id),
     (SELECT * FROM popularity LEFT JOIN meta USING (movie_id)) m
WHERE route = 'user_recs' AND {LIST_GENRE_FILTER} QUALIFY rank <= coalesce(top_n, 10)
"""

HOME_PAGE_SHELVES = f"""
WITH {POPULARITY_CTE}, {RANKED_SCORES_CTE}, {METADATA_CTE}, {WATCHLIST_CTE}, {POSTER_PATHS_CTE},
visitors AS (SELECT DISTINCT user_id FROM feedback WHERE user_id IS NOT NULL),
popular AS (
    SELECT movie_id, row_number() OVER (ORDER BY pop_score DESC, movie_id) AS rank
    FROM popularity QUALIFY rank <= 50
),
shelves AS (
    SELECT user_id, 'popular' AS shelf, rank, movie_id::VARCHAR AS movie_id FROM visitors, popular
    UNION ALL SELECT user_id::VARCHAR, 'for_you', rank, movie_id::VARCHAR FROM ranked_scores
        WHERE rank <= 50 AND user_id::VARCHAR IN (SELECT user_id FROM visitors)
    UNION ALL SELECT user_id, 'my_list',
        row_number() OVER (PARTITION BY user_id ORDER BY listed_at NULLS FIRST, movie_id), movie_id
        FROM saved
)
SELECT user_id, shelf, rank::INT AS rank, movie_id, title, poster_path
FROM shelves LEFT JOIN meta_by_text USING (movie_id) LEFT JOIN poster_paths USING (movie_id)
"""

LIST_USERS = """
WITH ids AS (
    SELECT user_id::VARCHAR AS user_id FROM user_vectors
    UNION SELECT user_id FROM feedback WHERE user_id IS NOT NULL
),
keyed AS (
    SELECT user_id, trim(user_id, ' ') AS trimmed, CASE WHEN regexp_full_match(trimmed, '[0-9]+')
        THEN lpad(trimmed, (max(length(user_id)) OVER ())::INT, '0') END AS number
    FROM ids
)
SELECT row_number() OVER (ORDER BY number NULLS LAST, trimmed, user_id)::INT AS ordinal, user_id
FROM keyed QUALIFY ordinal <= 200
"""

NORMALIZE_MOVIE_VECTORS = f"""
WITH {_VECTOR_NORMS_CTE}
SELECT movie_id, vector_norm,
       [coalesce(x::DOUBLE / nullif(vector_norm, 0), 0) FOR x IN features] AS unit_features
FROM measured
"""

SIMILAR_MOVIES = f"""
WITH {_NEIGHBOURS_CTE}
SELECT request_id, rank, n.movie_id, score, title, genres, release_year
FROM api_requests r JOIN neighbours n ON r.movie_id = query_movie_id::VARCHAR
LEFT JOIN meta ON meta.movie_id = n.movie_id
WHERE route = 'similar' AND rank <= coalesce(top_n, 10)
"""

SIMILAR_MOVIES_ALL = f"""
WITH {_NEIGHBOURS_CTE} SELECT * FROM neighbours LEFT JOIN meta USING (movie_id) WHERE rank <= 10
"""
