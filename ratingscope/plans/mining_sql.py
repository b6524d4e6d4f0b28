"""DuckDB reference SQL for the mining queries that do not depend on a fitted model."""

from ratingscope.plans.shared_sql import FACTS_CTE

_BASKETS_CTE = f"""{FACTS_CTE},
baskets AS (
    SELECT DISTINCT movie_id, coalesce(list_sort(list_distinct(genre_list)), []) AS items
    FROM facts
)"""

# Enumerate every non-empty subset of each basket using a bitmask.
_FREQUENT_ITEMSETS_CTE = f"""{_BASKETS_CTE},
subsets AS (
    SELECT list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS members
    FROM (SELECT items, unnest(range(1, 1 << len(items))) AS mask FROM baskets)
),
frequent AS (
    SELECT members, count(*) AS n, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM subsets GROUP BY members HAVING 100 * count(*) >= (SELECT count(*) FROM baskets)
)"""

_RULES_CTE = f"""{_FREQUENT_ITEMSETS_CTE},
rules AS (
    SELECT array_to_string(given.members, '|') AS antecedent, single.members[1] AS consequent,
           whole.support, whole.n / given.n AS confidence, confidence / single.support AS lift
    FROM frequent given, frequent single, frequent whole
    WHERE len(single.members) = 1 AND whole.members = list_sort(given.members || single.members)
      AND 10 * whole.n >= given.n
)"""

MOVIE_FEATURES = f"""
WITH {FACTS_CTE},
stats AS (
    SELECT movie_id, release_year, coalesce(genres, '') AS genres,
           count(*) AS rating_count, avg(rating) AS avg_rating
    FROM facts JOIN movies USING (movie_id) GROUP BY ALL
),
indexed AS (
    SELECT genres, (row_number() OVER (ORDER BY count(*) DESC, genres) - 1)::INT AS genre_index
    FROM stats GROUP BY genres
)
SELECT movie_id, release_year, genres, genre_index, rating_count, avg_rating,
       (avg_rating > 3)::INT + (avg_rating > 4)::INT AS rating_class
FROM stats JOIN indexed USING (genres)
"""

GENRE_BASKETS = f"WITH {_BASKETS_CTE} SELECT * FROM baskets"

FREQUENT_GENRE_SETS = f"""
WITH {_FREQUENT_ITEMSETS_CTE}
SELECT array_to_string(members, '|') AS genre_set, len(members)::INT AS set_size,
       n AS basket_count, row_number() OVER (ORDER BY n DESC, genre_set)::INT AS rank
FROM frequent
"""

GENRE_ASSOCIATION_RULES = f"WITH {_RULES_CTE} SELECT * FROM rules"

GENRE_RULE_MATRIX = f"""
WITH {_RULES_CTE}
SELECT antecedent, consequent, confidence
FROM (SELECT DISTINCT antecedent FROM rules)
CROSS JOIN (SELECT DISTINCT consequent FROM rules)
LEFT JOIN rules USING (antecedent, consequent)
"""
