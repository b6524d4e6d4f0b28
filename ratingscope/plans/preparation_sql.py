"""DuckDB reference SQL for the preparation queries."""

from ratingscope.plans.shared_sql import (
    DENSE_RATINGS_CTE,
    METADATA_CTE,
    VALID_RATINGS_CTE,
)

AUDIT_DATASET = f"""
WITH {METADATA_CTE}
SELECT 'ratings_incomplete' AS check_name, count(*) AS violations FROM ratings
    WHERE user_id IS NULL OR movie_id IS NULL OR rated_at IS NULL
       OR rating IS NULL OR isnan(rating)
UNION ALL SELECT 'ratings_off_scale', count(*) FROM ratings
    WHERE NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL SELECT 'ratings_repeated', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
UNION ALL SELECT 'ratings_unknown_movie', count(movie_id)
    FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'users_under_20', count(user_id)
    FROM (SELECT user_id FROM ratings GROUP BY user_id HAVING count(DISTINCT movie_id) < 20)
UNION ALL SELECT 'tags_incomplete', count(*) FROM movie_tags
    WHERE user_id IS NULL OR movie_id IS NULL OR tag_text IS NULL OR tagged_at IS NULL
UNION ALL SELECT 'tags_unknown_movie', count(movie_id)
    FROM movie_tags ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'movies_unused', count(*)
    FROM movies ANTI JOIN ratings USING (movie_id) ANTI JOIN movie_tags USING (movie_id)
UNION ALL SELECT 'movies_without_year', count(*) FROM meta WHERE release_year IS NULL
UNION ALL SELECT 'movies_without_link', count(*) FROM movies ANTI JOIN movie_links USING (movie_id)
UNION ALL SELECT 'links_incomplete', count(*) FROM movie_links
    WHERE imdb_id IS NULL OR tmdb_id IS NULL
UNION ALL SELECT 'links_unknown_movie', count(*) FROM movie_links ANTI JOIN movies USING (movie_id)
"""

CLEAN_RATINGS = (
    f"WITH {VALID_RATINGS_CTE} SELECT *, rated_at IS NOT NULL AS has_time FROM valid"
)

FILTER_SPARSE_RATINGS = f"WITH {DENSE_RATINGS_CTE} SELECT * FROM dense"

DENSE_RATING_CORE = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
passes AS (
    SELECT *, false AS settled FROM valid WHERE rated_at IS NOT NULL
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, bool_and(enough) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 20
              AND count(*) OVER (PARTITION BY movie_id) >= 20 AS enough
        FROM passes WHERE NOT settled
    )
    QUALIFY enough
)
SELECT * EXCLUDE (settled) FROM passes WHERE settled
"""

INDEX_IDS = f"""
WITH {VALID_RATINGS_CTE},
ids AS (
    SELECT 'user' AS kind, user_id AS source_id FROM valid
    UNION ALL SELECT 'movie', movie_id FROM valid
)
SELECT kind, source_id,
       (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, source_id::VARCHAR) - 1)::INT
           AS dense_index,
       count(*) AS rating_count
FROM ids GROUP BY kind, source_id
"""
