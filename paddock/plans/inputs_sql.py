"""Common table expressions shared by the DuckDB reference queries."""

CHANGELOG_CTE = """changelog AS (
    SELECT DISTINCT * FROM animal_log
    WHERE animal_id IS NOT NULL AND (deleted OR (zoo_id IS NOT NULL AND max_calories IS NOT NULL))
)"""

RESIDENTS_CTE = f"""{CHANGELOG_CTE},
residents AS (
    SELECT * FROM changelog QUALIFY seq = max(seq) OVER (PARTITION BY animal_id) AND NOT deleted
)"""

PAIRS_CTE = f"""{CHANGELOG_CTE},
pairs AS (
    SELECT * FROM changelog WHERE NOT deleted QUALIFY seq = max(seq) OVER (PARTITION BY zoo_id, animal_id)
)"""

CHANGES_CTE = f"""{CHANGELOG_CTE},
records AS (
    SELECT seq, animal_id, arrived_at::DATE AS day,
           IF(deleted, NULL, zoo_id) AS zoo_id, IF(deleted, NULL, max_calories) AS max_calories
    FROM changelog
),
changes AS (
    SELECT *, lag(zoo_id) OVER animal AS old_zoo_id, lag(max_calories) OVER animal AS old_max_calories
    FROM records
    WINDOW animal AS (PARTITION BY animal_id ORDER BY seq)
    QUALIFY zoo_id IS DISTINCT FROM old_zoo_id OR max_calories IS DISTINCT FROM old_max_calories
)"""

STEPS_CTE = f"""{CHANGES_CTE},
steps AS (
    SELECT *, row_number() OVER (ORDER BY seq, sign) AS step_no
    FROM (
        SELECT seq, 1 AS sign, zoo_id, animal_id, max_calories, day FROM changes
        UNION ALL
        SELECT seq, -1, old_zoo_id, animal_id, old_max_calories, day FROM changes
    )
    WHERE zoo_id IS NOT NULL
)"""

# One row per step and animal in the zoo after that step. An empty zoo yields one row with a null animal.
STEP_MEMBERS_CTE = f"""{STEPS_CTE},
stays AS (
    SELECT *, lead(step_no, 1, 9223372036854775807) OVER (PARTITION BY animal_id ORDER BY step_no) AS end_no
    FROM steps QUALIFY sign = 1
),
step_members AS (
    SELECT s.seq, s.sign, s.zoo_id, s.day, s.step_no, m.animal_id, m.max_calories
    FROM steps s
    LEFT JOIN stays m ON m.zoo_id = s.zoo_id AND m.step_no <= s.step_no AND s.step_no < m.end_no
)"""

SAVED_TOTALS_CTE = """saved_totals AS (
    SELECT zoo_id, animal_id, arg_max_null(fill, seq)::BIGINT AS fill FROM opening_fills GROUP BY ALL
)"""

ROSTER_TEXT_EXPR = "coalesce(string_agg(animal_id || ':' || max_calories, ',' ORDER BY animal_id, max_calories), '')"
