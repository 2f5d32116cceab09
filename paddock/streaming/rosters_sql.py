"""DuckDB SQL for the expected final results of the queries in ``rosters``."""

from paddock.plans.inputs_sql import CHANGELOG_CTE, RESIDENTS_CTE
from paddock.plans.rosters_sql import ROSTER_HISTORY

ROSTER_HISTORY_STREAM = ROSTER_HISTORY

ZOO_TOTALS_STREAM = f"""
WITH {RESIDENTS_CTE}
SELECT zoo_id, count(animal_id) AS n_animals, coalesce(sum(max_calories), 0)::BIGINT AS total_max_calories,
       max(max_calories) AS largest_max_calories
FROM (SELECT DISTINCT zoo_id FROM changelog WHERE NOT deleted) LEFT JOIN residents USING (zoo_id)
GROUP BY zoo_id
"""

PARCEL_ROSTER_ENRICH_STREAM = f"""
WITH {CHANGELOG_CTE},
stays AS (
    SELECT *, coalesce(lead(seq) OVER (PARTITION BY animal_id ORDER BY seq) - 1, 9223372036854775807) AS last_seq
    FROM changelog QUALIFY NOT deleted
)
SELECT p.seq, p.zoo_id, p.calories, count(animal_id) AS n_animals,
       coalesce(sum(max_calories), 0)::BIGINT AS total_max_calories
FROM (SELECT DISTINCT * FROM food_parcels WHERE zoo_id IS NOT NULL) p
LEFT JOIN stays s ON s.zoo_id = p.zoo_id AND p.seq BETWEEN s.seq AND s.last_seq
GROUP BY ALL
"""
