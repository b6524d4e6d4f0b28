"""DuckDB reference SQL for the evaluation queries."""

from ratingscope.plans.shared_sql import (
    DOT_PRODUCT,
    POPULARITY_CTE,
    RANKED_SCORES_CTE,
    VALID_RATINGS_CTE,
)

_SCORED_CTE = f"""{VALID_RATINGS_CTE},
scored AS (
    SELECT user_id, movie_id, rating, {DOT_PRODUCT} AS prediction
    FROM valid JOIN user_vectors u USING (user_id) JOIN movie_vectors m USING (movie_id)
)"""

_CLASSIFIED_CTE = f"""{_SCORED_CTE},
classes AS (SELECT unnest([0, 1, 2]) AS class),
classified AS (
    SELECT (rating > 3)::INT + (rating > 4)::INT AS truly,
           (prediction > 3)::INT + (prediction > 4)::INT AS predicted
    FROM scored
)"""

PREDICT_RATINGS = f"WITH {_SCORED_CTE} SELECT * FROM scored"

PREDICTION_ERRORS = f"""
WITH {_SCORED_CTE}
SELECT count(*) AS scored_count, (SELECT count(*) FROM valid) - count(*) AS unscored_count,
       sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae,
       sqrt(avg(pow((SELECT avg(rating) FROM valid) - rating, 2))) AS baseline_rmse
FROM scored
"""

PREDICTION_CALIBRATION = f"""
WITH {_SCORED_CTE}
SELECT if(count(DISTINCT rating) > 1, regr_slope(prediction, rating), NULL) AS slope,
       avg(prediction) - slope * avg(rating) AS intercept,
       least(min(rating), min(prediction)) AS min_value,
       greatest(max(rating), max(prediction)) AS max_value
FROM scored
"""

RESIDUALS_BY_RELEASE_YEAR = rf"""
WITH {_SCORED_CTE}
SELECT TRY_CAST(regexp_extract(title, '\((\d\d\d\d)\)', 1) AS INT) AS release_year,
       count(*) AS rating_count, avg(prediction - rating) AS avg_residual, avg(rating) AS avg_rating
FROM scored JOIN movies USING (movie_id) WHERE release_year IS NOT NULL GROUP BY release_year
"""

RATING_CLASS_CONFUSION = f"""
WITH {_CLASSIFIED_CTE}
SELECT t.class AS true_class, p.class AS predicted_class, count(truly) AS rating_count,
       coalesce(rating_count / nullif(sum(rating_count) OVER (PARTITION BY t.class), 0), 0)
           AS class_share
FROM classes t CROSS JOIN classes p LEFT JOIN classified ON truly = t.class AND predicted = p.class
GROUP BY t.class, p.class
"""

RATING_CLASS_METRICS = f"""
WITH {_CLASSIFIED_CTE},
per_class AS (
    SELECT count(*) FILTER (truly = class) AS weight,
           count(*) FILTER (truly = class AND predicted = class) AS agreed,
           coalesce(agreed / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           agreed / weight AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM classes, classified GROUP BY class HAVING weight > 0
)
SELECT sum(agreed) / sum(weight) AS accuracy, sum(p * weight) / sum(weight) AS weighted_precision,
       sum(r * weight) / sum(weight) AS weighted_recall,
       sum(f1 * weight) / sum(weight) AS weighted_f1
FROM per_class
"""

RECOMMENDATION_HITS = f"""
WITH {VALID_RATINGS_CTE}, {RANKED_SCORES_CTE},
shown AS (SELECT user_id, list(movie_id) AS listed FROM ranked_scores WHERE rank <= 10 GROUP BY 1),
liked AS (SELECT user_id, list(DISTINCT movie_id) AS good FROM valid WHERE rating >= 4 GROUP BY 1)
SELECT user_id, len(list_intersect(listed, good)) AS hit_count,
       len(listed) AS recommended_count, len(good) AS relevant_count
FROM shown JOIN liked USING (user_id)
"""

PRECISION_RECALL_AT_K = f"""
SELECT count(*) AS user_count, avg(hit_count / recommended_count) AS precision_at_10,
       avg(hit_count / relevant_count) AS recall_at_10
FROM ({RECOMMENDATION_HITS})
"""

PERSONALIZATION_DIFF = f"""
WITH {POPULARITY_CTE}, {RANKED_SCORES_CTE},
popular AS (SELECT * FROM popularity ORDER BY pop_score DESC, movie_id LIMIT 20)
SELECT user_id, count(*)::INT AS list_length, (count(*) - count(pop_score))::INT AS not_popular
FROM ranked_scores LEFT JOIN popular USING (movie_id) WHERE rank <= 20 GROUP BY user_id
"""
