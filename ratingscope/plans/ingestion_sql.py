"""DuckDB reference SQL for the ingestion queries."""

_PARSED_LINES_CTE = """lines AS (
    SELECT delivery_id, file_name, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)"""


def _parse_integer(field_index: int) -> str:
    digits = f"regexp_extract(fields[{field_index}], '^ *([+-]?[0-9]+) *$', 1)"
    return f"TRY_CAST({digits} AS BIGINT)"


def _parse_decimal(field_index: int) -> str:
    digits = f"regexp_extract(fields[{field_index}], '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)) *$', 1)"
    return f"TRY_CAST({digits} AS DOUBLE)"


_RATINGS_QUERY = f"""
SELECT delivery_id, {_parse_integer(1)} AS user_id, {_parse_integer(2)} AS movie_id,
       {_parse_decimal(3)} AS rating, {_parse_integer(4)} AS rated_at
FROM lines WHERE file_name = 'ratings.csv'
"""

_TAGS_QUERY = f"""
SELECT delivery_id, {_parse_integer(1)} AS user_id, {_parse_integer(2)} AS movie_id,
       fields[3] AS tag_text, {_parse_integer(4)} AS tagged_at
FROM lines WHERE file_name = 'tags.csv'
"""

_MOVIES_QUERY = f"""
SELECT delivery_id, {_parse_integer(1)} AS movie_id, fields[2] AS title, fields[3] AS genres
FROM lines WHERE file_name = 'movies.csv'
"""

_LINKS_QUERY = f"""
SELECT delivery_id, {_parse_integer(1)} AS movie_id, fields[2] AS imdb_id, fields[3] AS tmdb_id
FROM lines WHERE file_name = 'links.csv'
"""

READ_RATINGS_CSV = f"""
WITH {_PARSED_LINES_CTE}
SELECT * FROM ({_RATINGS_QUERY})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

READ_TAGS_CSV = f"WITH {_PARSED_LINES_CTE} {_TAGS_QUERY}"

READ_MOVIES_CSV = f"WITH {_PARSED_LINES_CTE} {_MOVIES_QUERY}"

READ_LINKS_CSV = f"WITH {_PARSED_LINES_CTE} {_LINKS_QUERY}"

INGEST_DATASET = f"""
WITH {_PARSED_LINES_CTE},
files AS (
    SELECT delivery_id, file_name[:-5] AS table_name FROM csv_lines
    WHERE file_name IN ('ratings.csv', 'tags.csv', 'movies.csv', 'links.csv')
    GROUP BY delivery_id, file_name QUALIFY count(*) OVER (PARTITION BY delivery_id) = 4
),
landed AS (
    SELECT delivery_id, 'ratings' AS table_name, movie_id,
           user_id IS NULL OR rating IS NULL OR rated_at IS NULL AS gaps FROM ({_RATINGS_QUERY})
    UNION ALL SELECT delivery_id, 'tags', movie_id,
           user_id IS NULL OR tag_text IS NULL OR tagged_at IS NULL FROM ({_TAGS_QUERY})
    UNION ALL SELECT delivery_id, 'movies', movie_id,
           title IS NULL OR genres IS NULL FROM ({_MOVIES_QUERY})
    UNION ALL SELECT delivery_id, 'links', movie_id,
           imdb_id IS NULL OR tmdb_id IS NULL FROM ({_LINKS_QUERY})
)
SELECT delivery_id, table_name, count(gaps) AS row_count,
       count(gaps) FILTER (gaps OR movie_id IS NULL) AS incomplete_rows,
       count(DISTINCT movie_id) AS movie_count
FROM files LEFT JOIN landed USING (delivery_id, table_name) GROUP BY ALL
"""
