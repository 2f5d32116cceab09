"""DuckDB SQL equivalents of the queries in ``rosters``."""

from paddock.plans.inputs_sql import (
    CHANGES_CTE,
    RESIDENTS_CTE,
    ROSTER_TEXT_EXPR,
    STEP_MEMBERS_CTE,
    STEPS_CTE,
)

_STORED_CTE = """stored AS (
    SELECT DISTINCT zoo_id, animal.animal_id, animal.max_calories
    FROM (SELECT zoo_id, unnest(animals) AS animal FROM stored_rosters)
    WHERE animal.animal_id IS NOT NULL AND animal.max_calories IS NOT NULL
)"""

ANIMAL_TABLE = f"WITH {RESIDENTS_CTE} SELECT animal_id, zoo_id, max_calories, seq, record_ts FROM residents"

ANIMAL_CHANGES = f"""
WITH {CHANGES_CTE}
SELECT seq, animal_id,
       CASE WHEN zoo_id IS NULL THEN 'delete' WHEN old_zoo_id IS NULL THEN 'insert'
            WHEN zoo_id = old_zoo_id THEN 'update' ELSE 'move' END AS kind,
       old_zoo_id, old_max_calories, zoo_id, max_calories
FROM changes
"""

ANIMAL_VERSIONS = f"""
WITH {CHANGES_CTE}
SELECT animal_id, seq AS valid_from, lead(seq) OVER animal AS valid_to, zoo_id, max_calories,
       count(zoo_id) OVER animal AS version_no
FROM changes
WINDOW animal AS (PARTITION BY animal_id ORDER BY seq)
QUALIFY zoo_id IS NOT NULL
"""

ROSTER_DELTAS = (
    f"WITH {STEPS_CTE} SELECT seq, sign, zoo_id, animal_id, max_calories FROM steps"
)

ROSTER_HISTORY = f"""
WITH {STEP_MEMBERS_CTE}
SELECT seq, sign, zoo_id, count(animal_id) AS n_animals, {ROSTER_TEXT_EXPR} AS animals
FROM step_members
GROUP BY seq, sign, zoo_id
"""

ROSTER_SNAPSHOT = f"""
WITH {RESIDENTS_CTE}
SELECT zoo_id, count(animal_id) AS n_animals, {ROSTER_TEXT_EXPR} AS animals
FROM (SELECT DISTINCT zoo_id FROM changelog WHERE NOT deleted) LEFT JOIN residents USING (zoo_id)
GROUP BY zoo_id
"""

ROSTER_COMMIT_UPDATES = f"""
WITH {STEP_MEMBERS_CTE},
commits AS (SELECT max(step_no) AS step_no, count(*) AS n_steps FROM steps GROUP BY zoo_id, day)
SELECT zoo_id, day AS commit_day, n_steps, seq AS last_seq,
       count(animal_id) AS n_animals, {ROSTER_TEXT_EXPR} AS animals
FROM commits JOIN step_members USING (step_no)
GROUP BY zoo_id, day, n_steps, seq
"""

ROSTER_APPLY_DELTAS = f"""
WITH {STEPS_CTE}, {_STORED_CTE},
touched AS (SELECT zoo_id, animal_id, max_calories, arg_max(sign, step_no) AS sign FROM steps GROUP BY ALL),
elements AS (
    SELECT zoo_id, animal_id, max_calories
    FROM stored FULL JOIN touched USING (zoo_id, animal_id, max_calories)
    WHERE sign IS DISTINCT FROM -1
)
SELECT zoo_id, count(animal_id) AS n_elements, {ROSTER_TEXT_EXPR} AS animals
FROM (SELECT zoo_id FROM stored_rosters UNION SELECT zoo_id FROM steps) LEFT JOIN elements USING (zoo_id)
GROUP BY zoo_id
"""

ROSTER_TABLE_MERGE = f"""
WITH {RESIDENTS_CTE}, {_STORED_CTE},
elements AS (
    SELECT zoo_id, animal_id, max_calories FROM stored ANTI JOIN changelog USING (animal_id)
    UNION ALL
    SELECT zoo_id, animal_id, max_calories FROM residents
),
zoos AS (SELECT zoo_id FROM stored_rosters UNION SELECT zoo_id FROM changelog WHERE NOT deleted),
merged AS (
    SELECT zoo_id, count(animal_id) AS n_animals, {ROSTER_TEXT_EXPR} AS animals
    FROM zoos LEFT JOIN elements USING (zoo_id) GROUP BY zoo_id
),
previous AS (
    SELECT zoo_id, {ROSTER_TEXT_EXPR} AS listed FROM stored_rosters LEFT JOIN stored USING (zoo_id) GROUP BY zoo_id
)
SELECT zoo_id, n_animals, animals,
       CASE WHEN listed IS NULL THEN 'inserted' WHEN listed = animals THEN 'unchanged'
            ELSE 'updated' END AS action
FROM merged LEFT JOIN previous USING (zoo_id)
"""

ROSTER_DRIFT = f"""
WITH {RESIDENTS_CTE}, {_STORED_CTE}
SELECT animal_id, s.zoo_id, s.max_calories, logged.seq,
       r.zoo_id AS current_zoo_id, r.max_calories AS current_max_calories,
       CASE WHEN r.zoo_id IS NULL THEN 'deleted' WHEN r.zoo_id = s.zoo_id THEN 'cap_changed' ELSE 'moved' END AS drift
FROM stored s
JOIN (SELECT animal_id, max(seq) AS seq FROM changelog GROUP BY animal_id) logged USING (animal_id)
LEFT JOIN residents r USING (animal_id)
WHERE r.zoo_id IS DISTINCT FROM s.zoo_id OR r.max_calories IS DISTINCT FROM s.max_calories
"""
