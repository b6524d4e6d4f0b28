"""DuckDB reference SQL for the exact analytics queries."""

from ratingscope.plans.shared_sql import METADATA_CTE, VALID_RATINGS_CTE, pieces

ANALYTICS_DASHBOARD = f"""
WITH {VALID_RATINGS_CTE}, {METADATA_CTE},
genres AS (SELECT unnest({pieces("genres", "[|]")}) AS genre FROM movies),
months AS (
    SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS label, count(*) AS n
    FROM valid WHERE rated_at BETWEEN -9223372036 AND 9223372036
    GROUP BY label ORDER BY label DESC LIMIT 24
),
page (section, ordinal, label, n, avg_rating) AS (
    SELECT 'totals', 1, 'movies', count(*), NULL FROM movies
    UNION ALL SELECT 'totals', 2, 'ratings', count(*), avg(rating) FROM valid
    UNION ALL SELECT 'totals', 3, 'users', count(DISTINCT user_id), NULL FROM valid
    UNION ALL SELECT 'top_genres', row_number() OVER (ORDER BY count(*) DESC, genre) AS place,
        genre, count(*), NULL
        FROM genres WHERE genre <> '(no genres listed)' GROUP BY genre QUALIFY place <= 15
    UNION ALL SELECT 'rating_distribution', row_number() OVER (ORDER BY rating),
        rating::VARCHAR, count(*), NULL FROM valid GROUP BY rating
    UNION ALL SELECT 'movies_by_year', row_number() OVER (ORDER BY release_year),
        release_year::VARCHAR, count(*), NULL
        FROM meta WHERE release_year BETWEEN 1900 AND 2030 GROUP BY release_year
    UNION ALL SELECT 'top_movies',
        row_number() OVER (ORDER BY count(*) DESC, avg(rating) DESC, movie_id) AS place,
        coalesce(nullif(title, ''), 'Movie ' || movie_id), count(*), avg(rating)
        FROM valid LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title QUALIFY place <= 20
    UNION ALL SELECT 'top_users', row_number() OVER (ORDER BY count(*) DESC, user_id) AS place,
        user_id::VARCHAR, count(*), NULL FROM valid GROUP BY user_id QUALIFY place <= 20
    UNION ALL SELECT 'monthly_activity', row_number() OVER (ORDER BY label), label, n, NULL
        FROM months
)
SELECT * REPLACE (ordinal::INT AS ordinal) FROM page
"""

DATASET_SUMMARY = f"""
WITH {VALID_RATINGS_CTE}
SELECT (SELECT count(*) FROM movies) AS catalogue_movies, count(*) AS rating_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS rated_movies,
       avg(rating) AS avg_rating
FROM valid
"""
