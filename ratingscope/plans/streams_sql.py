"""DuckDB reference SQL for the output of the streaming queries once all input is processed."""

from ratingscope.plans.feedback_sql import (
    FEEDBACK_HISTORY,
    RECORD_FEEDBACK,
    build_site_chart_ctes,
)
from ratingscope.plans.shared_sql import METADATA_CTE, WATCHLIST_CTE, VALID_RATINGS_CTE

STREAM_RECORD_FEEDBACK = RECORD_FEEDBACK

STREAM_WATCHLISTS = f"WITH {WATCHLIST_CTE} SELECT * FROM saved"

STREAM_FEEDBACK_HISTORY = f"""
SELECT user_id, rank, ts, movie_id, action_name FROM ({FEEDBACK_HISTORY}) WHERE history_of <> ''
"""

STREAM_POPULARITY = f"""
WITH {VALID_RATINGS_CTE}, {METADATA_CTE},
totals AS (SELECT movie_id, count(*) AS pop_score, avg(rating) AS avg_rating FROM valid GROUP BY 1)
SELECT * FROM totals LEFT JOIN meta USING (movie_id)
"""

STREAM_TRENDING = f"""
WITH {METADATA_CTE}, {build_site_chart_ctes("feedback", "feedback")}
SELECT rank, movie_id, score, title FROM ranked LEFT JOIN meta_by_text USING (movie_id)
"""
