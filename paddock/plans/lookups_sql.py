"""DuckDB reference SQL for the queries in ``lookups``."""

from paddock.plans.inputs_sql import (
    CHANGELOG_CTE,
    PAIRS_CTE,
    ROSTER_TEXT_EXPR,
    SAVED_TOTALS_CTE,
)

ZOO_ANIMAL_RANGE_LOOKUP = f"""
WITH {PAIRS_CTE}
SELECT zoo_id, count(animal_id) AS n_animals, {ROSTER_TEXT_EXPR} AS animals
FROM (SELECT DISTINCT zoo_id FROM food_parcels WHERE zoo_id IS NOT NULL)
LEFT JOIN (SELECT * FROM pairs WHERE animal_id BETWEEN 0 AND 2147483647) USING (zoo_id)
GROUP BY zoo_id
"""

PARCEL_ANIMALS_ASOF = f"""
WITH {CHANGELOG_CTE},
seen AS (
    SELECT p.seq, p.zoo_id, a.animal_id, arg_max(a.max_calories, a.seq) AS max_calories
    FROM food_parcels p
    LEFT JOIN (SELECT * FROM changelog WHERE NOT deleted AND animal_id >= 0) a
        ON a.zoo_id = p.zoo_id AND a.seq <= p.seq
    GROUP BY ALL
)
SELECT seq, zoo_id, count(animal_id) AS n_animals, coalesce(sum(max_calories), 0)::BIGINT AS total_max_calories,
       min(animal_id) AS first_animal_id, arg_min(max_calories, animal_id) AS first_max_calories
FROM seen
GROUP BY seq, zoo_id
"""

ANIMAL_OPENING_ROOM = f"""
WITH {PAIRS_CTE}, {SAVED_TOTALS_CTE}
SELECT zoo_id, animal_id, max_calories, coalesce(t.fill, 0) AS fill, t.fill IS NOT NULL AS has_total,
       max_calories - coalesce(t.fill, 0) AS room
FROM pairs LEFT JOIN saved_totals t USING (zoo_id, animal_id)
WHERE animal_id >= 0
"""

STALE_RESIDENTS = f"""
WITH {CHANGELOG_CTE},
followed AS (
    SELECT *, lead(seq) OVER (PARTITION BY animal_id ORDER BY seq) AS left_seq,
           first(IF(deleted, NULL, zoo_id)) OVER (PARTITION BY animal_id ORDER BY seq DESC) AS current_zoo_id
    FROM changelog WHERE animal_id >= 0
),
held AS (
    SELECT *, animal_id = min(animal_id) OVER (PARTITION BY zoo_id) AS is_first
    FROM followed WHERE NOT deleted QUALIFY seq = max(seq) OVER (PARTITION BY zoo_id, animal_id)
)
SELECT h.zoo_id, animal_id, current_zoo_id, left_seq, is_first, count(DISTINCT p.seq) AS parcels_since
FROM held h
LEFT JOIN (SELECT * FROM food_parcels WHERE calories IS NOT NULL) p ON p.zoo_id = h.zoo_id AND p.seq >= left_seq
WHERE current_zoo_id IS DISTINCT FROM h.zoo_id
GROUP BY ALL
"""
