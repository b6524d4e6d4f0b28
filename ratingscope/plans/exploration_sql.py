"""DuckDB reference SQL for the exploration queries."""

from ratingscope.plans.shared_sql import FACTS_CTE, PARSED_MOVIES_CTE

_GENRE_FACTS_CTE = """genre_facts AS (
    SELECT unnest(genre_list) AS genre, release_year // 10 * 10 AS release_decade, rating
    FROM facts
)"""

_TAG_FACTS_CTE = """tag_facts AS (
    SELECT DISTINCT user_id, movie_id, tag_text, rating
    FROM facts JOIN movie_tags USING (user_id, movie_id) WHERE tag_text IS NOT NULL
)"""

EXPLORATION_STATISTICS = f"""
WITH {FACTS_CTE}, {_GENRE_FACTS_CTE}, {_TAG_FACTS_CTE},
labelled AS (
    SELECT 'genre' AS section, genre AS label, rating FROM genre_facts
    UNION ALL SELECT 'decade_genre', release_decade || '|' || genre, rating FROM genre_facts
    UNION ALL SELECT 'title', clean_title, rating FROM facts
    UNION ALL SELECT 'year', release_year::VARCHAR, rating FROM facts
    UNION ALL SELECT 'tag', tag_text, rating FROM tag_facts
)
SELECT section, label, count(*) AS fact_count, avg(rating) AS avg_rating FROM labelled GROUP BY ALL
"""

PARSE_MOVIE_TITLES = f"WITH {PARSED_MOVIES_CTE} SELECT * FROM parsed"

TAGGED_RATINGS = f"""
WITH {FACTS_CTE}, {_TAG_FACTS_CTE},
lists AS (
    SELECT user_id, movie_id, list(tag_text ORDER BY tag_text) AS tags FROM tag_facts GROUP BY ALL
)
SELECT facts.*, coalesce(tags, []) AS tag_list FROM facts LEFT JOIN lists USING (user_id, movie_id)
"""

RATED_TAG_APPLICATIONS = f"""
WITH {FACTS_CTE}
SELECT user_id, movie_id, tag_text, rating, clean_title, release_year, genre_list
FROM facts JOIN movie_tags USING (user_id, movie_id)
"""

_SUMMARY_AGGREGATES = """count(*) AS fact_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    min(x) AS min_value, max(x) AS max_value"""

DESCRIBE_RATING_AND_YEAR = f"""
WITH {FACTS_CTE}
SELECT 'rating' AS column_name, {_SUMMARY_AGGREGATES} FROM (SELECT rating AS x FROM facts)
UNION ALL SELECT 'release_year', {_SUMMARY_AGGREGATES} FROM (SELECT release_year::DOUBLE AS x FROM facts)
"""

RATING_BOX_STATS = f"""
WITH {FACTS_CTE},
fenced AS (
    SELECT rating, q,
           rating BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM facts, (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS q FROM facts)
)
SELECT max(q[1]) AS q1, max(q[2]) AS median_rating, max(q[3]) AS q3,
       min(rating) FILTER (inside) AS lower_whisker, max(rating) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
"""

RELEASE_YEAR_HISTOGRAM = f"""
WITH {FACTS_CTE},
bounds AS (SELECT min(release_year) AS lo, max(release_year) - min(release_year) AS span FROM facts)
SELECT CASE WHEN span = 0 THEN 1 ELSE least(40, 1 + 40 * (release_year - lo) // span) END AS bin_no,
       lo + (bin_no - 1) * span / 40 AS bin_start, lo + bin_no * span / 40 AS bin_end,
       count(*) AS fact_count
FROM facts, bounds GROUP BY bin_no, lo, span
"""

GENRE_RATINGS = f"""
WITH {FACTS_CTE}, {_GENRE_FACTS_CTE}
SELECT genre, count(*) AS fact_count, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY fact_count DESC, genre)::INT AS count_rank,
       row_number() OVER (ORDER BY avg_rating DESC, genre)::INT AS rating_rank,
       median(avg_rating) OVER () AS median_avg_rating
FROM genre_facts GROUP BY genre
"""

GENRE_DECADE_TRENDS = f"""
WITH {FACTS_CTE}, {_GENRE_FACTS_CTE},
biggest AS (
    SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS genre_rank
    FROM genre_facts GROUP BY genre QUALIFY genre_rank <= 10
)
SELECT genre, release_decade, count(*) AS fact_count, genre_rank
FROM genre_facts JOIN biggest USING (genre) GROUP BY ALL
"""

RATING_BY_RELEASE_YEAR = f"""
WITH {FACTS_CTE}
SELECT release_year, avg(rating) AS avg_rating,
       CASE WHEN count(*) OVER nearby = 5 THEN avg(avg_rating) OVER nearby END AS rolling_avg
FROM facts GROUP BY release_year
WINDOW nearby AS (ORDER BY release_year ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

MOST_RATED_TITLES = f"""
WITH {FACTS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, clean_title)::INT AS rank,
       clean_title, count(*) AS fact_count
FROM facts GROUP BY clean_title QUALIFY rank <= 10
"""

TOP_RATED_MOVIES = f"""
WITH {FACTS_CTE}
SELECT row_number() OVER (ORDER BY avg(rating) DESC, movie_id)::INT AS rank,
       movie_id, clean_title, avg(rating) AS avg_rating, count(*) AS rating_count
FROM facts GROUP BY movie_id, clean_title HAVING count(*) > 500 QUALIFY rank <= 10
"""

TAG_COUNTS = f"""
WITH {FACTS_CTE}, {_TAG_FACTS_CTE}
SELECT tag_text, count(*) AS fact_count FROM tag_facts GROUP BY tag_text
"""
