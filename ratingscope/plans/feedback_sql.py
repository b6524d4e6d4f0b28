"""DuckDB reference SQL for the feedback queries."""

from ratingscope.plans.shared_sql import METADATA_CTE, POPULARITY_CTE, WATCHLIST_CTE

_AS_OF = "epoch(TIMESTAMP '2024-03-01')"

# DuckDB accepts trailing commas and non-finite numbers, which are not valid JSON.
_NONSTANDARD_JSON_PATTERN = r"(?i),\s*[}\]]|nan|inf"
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'


def _json_object(column: str) -> str:
    masked_json = f"regexp_replace({column}, '{_JSON_STRING_PATTERN}', '0', 'g')"
    return f"""CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]')
        AND NOT regexp_matches({masked_json}, '{_NONSTANDARD_JSON_PATTERN}') THEN {column} END"""


def _string_field(key: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.{key}') = 'VARCHAR' THEN body ->> '$.{key}' END"
    )


def _first_window_day(dates_table: str, as_of: str = "DATE '2024-03-01'") -> str:
    return f"""(
    SELECT CASE WHEN max(log_date) < {as_of} - 30 THEN min(log_date) ELSE {as_of} - 30 END
    FROM (SELECT DISTINCT log_date FROM {dates_table} ORDER BY log_date DESC NULLS LAST LIMIT 5))"""


def _minmax_scale(column: str, partition_by: str = "") -> str:
    min_expr = f"min({column}) OVER ({partition_by})"
    max_expr = f"max({column}) OVER ({partition_by})"
    return f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"


_EVENT_FIELDS = f"""{_string_field("userId")} AS user_id, {_string_field("movieId")} AS movie_id,
    {_string_field("action")} AS action_name"""

_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$"
)

_LOG_CTE = rf"""log_lines AS (
    SELECT TRY_CAST(regexp_extract(file_name, '^(\d\d\d\d-\d\d-\d\d)\.jsonl$', 1) AS DATE)
               AS log_date,
           {_json_object("line_text")} AS body
    FROM feedback_lines WHERE file_name LIKE '%.jsonl'
),
log AS (
    SELECT log_date, timezone('UTC', TRY_CAST(t.clock AS TIMESTAMP) - to_minutes(coalesce(
               TRY_CAST(t.sign || t.hh AS INT) * 60 + TRY_CAST(t.sign || t.mm AS INT), 0))) AS ts,
           {_EVENT_FIELDS}
    FROM (
        SELECT *, regexp_extract({_string_field("ts")}, '{_ISO_TIMESTAMP_PATTERN}',
                                 ['clock', 'sign', 'hh', 'mm']) AS t
        FROM log_lines WHERE body IS NOT NULL
    )
)"""

# Requires an `events` CTE with a `chart` key and that chart's `as_of` time in epoch seconds.
_TRENDS_CTE = f"""trends AS (
    SELECT chart, movie_id, count(*) AS event_count,
           sum((action_name = 'list')::INT
               * pow(2, -coalesce((as_of - floor(epoch(ts))) / 86400, 0) / 14)
               ORDER BY ts) AS trend,
           {_minmax_scale("trend", "PARTITION BY chart")} AS scaled_trend
    FROM events WHERE movie_id IS NOT NULL AND action_name IN ('list', 'click')
    GROUP BY chart, movie_id
)"""

# Also requires a `charts` CTE with one row per `chart` to compute.
_RANKED_CTE = f"""{_TRENDS_CTE}, {POPULARITY_CTE},
baselines AS (
    SELECT * FROM charts, (
        SELECT movie_id::VARCHAR AS movie_id, {_minmax_scale("pop_score")} AS baseline FROM popularity)
),
ranked AS (
    SELECT chart, movie_id, 0.8 * coalesce(scaled_trend, 0) + 0.2 * coalesce(baseline, 0) AS score,
           row_number() OVER (PARTITION BY chart ORDER BY round(score, 9) DESC, movie_id)::INT
               AS rank
    FROM trends FULL JOIN baselines USING (chart, movie_id) QUALIFY rank <= 20
)"""


def build_site_chart_ctes(events_table: str, dates_table: str) -> str:
    """Build CTEs ending in `ranked`, the site-wide chart for events in the trending window."""
    return f"""charts AS (SELECT 0 AS chart),
    events AS (
        SELECT *, 0 AS chart, {_AS_OF} AS as_of FROM {events_table}
        WHERE log_date >= {_first_window_day(dates_table)}
    ), {_RANKED_CTE}"""


RECORD_FEEDBACK = f"""
SELECT timezone('UTC', received_at)::DATE AS log_date, received_at AS ts, {_EVENT_FIELDS}
FROM (SELECT received_at, {_json_object("body_text")} AS body FROM feedback_posts)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND action_name IS NOT NULL
"""

READ_FEEDBACK_LOG = f"WITH {_LOG_CTE} SELECT * FROM log"

FEEDBACK_HISTORY = """
SELECT history_of, row_number() OVER (PARTITION BY history_of ORDER BY ts DESC NULLS LAST,
           user_id NULLS LAST, movie_id NULLS LAST, action_name NULLS LAST)::INT AS rank,
       ts, user_id, movie_id, action_name
FROM (
    SELECT user_id AS history_of, * FROM feedback WHERE user_id <> ''
    UNION ALL SELECT '', * FROM feedback
)
QUALIFY rank <= 20
"""

RECENT_MOVIES = f"""
WITH {METADATA_CTE},
latest AS (
    SELECT user_id, movie_id, row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id NULLS LAST) AS place
    FROM feedback WHERE user_id <> '' QUALIFY place <= 50
),
recent AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(place))::INT AS rank,
           movie_id
    FROM latest WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id QUALIFY rank <= 20
)
SELECT * FROM recent LEFT JOIN meta_by_text USING (movie_id)
"""

WATCHLISTS = f"WITH {METADATA_CTE}, {WATCHLIST_CTE} SELECT * FROM saved LEFT JOIN meta_by_text USING (movie_id)"

FEEDBACK_WINDOW = " UNION ALL ".join(f"""
    SELECT {as_of} AS as_of_date, log_date, count(*) AS event_count,
           log_date < {as_of} - 30 AS is_fallback
    FROM feedback WHERE log_date >= {_first_window_day("feedback", as_of)} GROUP BY log_date
    """ for as_of in ("DATE '2024-03-01'", "DATE '2024-06-01'"))

DECAYED_SCORES = f"""
WITH events AS (SELECT *, 0 AS chart, {_AS_OF} AS as_of FROM feedback), {_TRENDS_CTE}
SELECT * EXCLUDE (chart) FROM trends
"""

TRENDING_MOVIES = f"""
WITH {METADATA_CTE}, {_LOG_CTE}, {build_site_chart_ctes("log", "log_lines")}
SELECT rank, movie_id, score, title, genres, release_year
FROM ranked LEFT JOIN meta_by_text USING (movie_id)
"""

TRENDING_PER_USER = f"""
WITH charts AS (SELECT DISTINCT user_id AS chart FROM feedback WHERE user_id <> ''),
events AS (
    SELECT *, user_id AS chart, {_AS_OF} AS as_of FROM feedback
    WHERE user_id <> '' AND log_date >= {_first_window_day("feedback")}
), {_RANKED_CTE}
SELECT chart AS user_id, rank, movie_id, score FROM ranked
"""

TRENDING_DAILY_BACKFILL = f"""
WITH charts AS (SELECT DISTINCT log_date AS chart FROM feedback),
events AS (
    SELECT *, epoch(chart + 1) AS as_of
    FROM feedback JOIN charts ON log_date BETWEEN chart - 29 AND chart
), {_RANKED_CTE}
SELECT chart AS chart_date, rank, movie_id, score FROM ranked
"""
