"""DuckDB reference SQL for the catalogue queries."""

from ratingscope.plans.shared_sql import (
    DENSE_RATINGS_CTE,
    CATALOGUE_GENRE_FILTER,
    LIST_GENRE_FILTER,
    YEAR_RANGE_FILTER,
    METADATA_CTE,
    POPULARITY_CTE,
    POSTER_PATHS_CTE,
    VALID_RATINGS_CTE,
    pieces,
)

_GENRE_VOCABULARY_CTE = f"""vocabulary AS (
    SELECT DISTINCT unnest({pieces("genres", "[|,]")}) AS genre FROM movies
)"""

_ORDER_BY_POPULARITY = "ORDER BY pop_score DESC NULLS LAST, m.movie_id"

PUBLISH_MOVIES_META = f"WITH {METADATA_CTE} SELECT * FROM meta"

PUBLISH_POPULARITY = f"""
WITH {POPULARITY_CTE}, {METADATA_CTE} SELECT * FROM popularity LEFT JOIN meta USING (movie_id)
"""

WEIGHTED_POPULARITY = f"""
WITH {VALID_RATINGS_CTE}, {METADATA_CTE},
scores AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
           sum(rating) AS popularity_score,
           row_number() OVER (ORDER BY popularity_score DESC, movie_id)::INT AS rank
    FROM valid GROUP BY movie_id HAVING count(*) >= 50
)
SELECT * FROM scores LEFT JOIN meta USING (movie_id)
"""

COLD_START_LIST = f"""
WITH {DENSE_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank, movie_id,
       count(*) AS rating_count, avg(rating) AS avg_rating, title, genres
FROM dense JOIN movies USING (movie_id) GROUP BY movie_id, title, genres
HAVING count(*) >= 100 AND avg(rating) >= 3.5 QUALIFY rank <= 100
"""

POPULAR_MOVIES = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id {_ORDER_BY_POPULARITY})::INT AS rank, m.*
FROM api_requests, ({PUBLISH_POPULARITY}) m
WHERE route = 'popular' AND {LIST_GENRE_FILTER}
QUALIFY rank <= coalesce(top_n, 10)
"""

BROWSE_MOVIES = f"""
WITH {POPULARITY_CTE}, {METADATA_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id {_ORDER_BY_POPULARITY})::INT AS rank, m.*
FROM api_requests, (SELECT * FROM meta LEFT JOIN popularity USING (movie_id)) m
WHERE route = 'browse' AND {YEAR_RANGE_FILTER} AND {CATALOGUE_GENRE_FILTER}
  AND contains(lower(coalesce(title, '')), lower(coalesce(search_text, '')))
QUALIFY rank <= coalesce(top_n, 50)
"""

GENRE_PAGES = f"""
WITH {POPULARITY_CTE}, {METADATA_CTE}, {_GENRE_VOCABULARY_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre {_ORDER_BY_POPULARITY})::INT AS rank,
       movie_id, title, pop_score
FROM (SELECT genre, genre AS genre_terms FROM vocabulary),
     (SELECT * FROM meta LEFT JOIN popularity USING (movie_id)) m
WHERE {CATALOGUE_GENRE_FILTER} QUALIFY rank <= 200
"""

MOVIES_BY_IDS = f"""
WITH {METADATA_CTE},
listed AS (
    SELECT request_id, generate_subscripts(ids, 1)::INT AS ordinal, unnest(ids) AS movie_id
    FROM (SELECT request_id, {pieces("movie_ids")} AS ids FROM api_requests WHERE route = 'by_ids')
)
SELECT * FROM listed LEFT JOIN meta_by_text USING (movie_id)
"""

POSTER_URLS = f"""
WITH {POSTER_PATHS_CTE},
listed AS (
    SELECT DISTINCT request_id, unnest({pieces("movie_ids")}) AS movie_id,
        if(poster_size IN ('w185', 'w342', 'w500', 'original'), poster_size, 'w342') AS size
    FROM api_requests WHERE route = 'posters'
)
SELECT request_id, movie_id, 'https://images.example/t/p/' || size || poster_path AS url
FROM listed JOIN poster_paths USING (movie_id) WHERE poster_path IS NOT NULL
"""

GENRE_MENU = f"""
WITH {_GENRE_VOCABULARY_CTE}
SELECT min(genre) AS genre,
       row_number() OVER (ORDER BY contains(name, 'no genre'), name)::INT AS ordinal,
       list(spelling ORDER BY spelling) AS spellings
FROM (SELECT genre, genre AS spelling, lower(genre) AS name FROM vocabulary) GROUP BY name
"""

RELEASE_YEAR_RANGE = f"""
WITH {METADATA_CTE}
SELECT min(release_year) AS min_year, max(release_year) AS max_year,
       coalesce(list_sort(list_distinct(list(release_year))), []) AS year_list
FROM meta
"""
