"""DuckDB reference SQL for the queries in ``roster_reports``."""

from paddock.plans.inputs_sql import CHANGES_CTE, STEP_MEMBERS_CTE

ZOO_RUNNING_TOTALS = f"""
WITH {STEP_MEMBERS_CTE}
SELECT seq, sign, zoo_id, count(animal_id) AS n_animals,
       coalesce(sum(max_calories), 0)::BIGINT AS total_max_calories, max(max_calories) AS largest_max_calories
FROM step_members
GROUP BY seq, sign, zoo_id
"""

ZOO_DAILY_HEADCOUNT = f"""
WITH {CHANGES_CTE},
moves AS (SELECT * FROM changes WHERE zoo_id IS DISTINCT FROM old_zoo_id),
movements AS (
    SELECT zoo_id, day, 1 AS arrives, 0 AS departs FROM moves WHERE zoo_id IS NOT NULL
    UNION ALL
    SELECT old_zoo_id, day, 0, 1 FROM moves WHERE old_zoo_id IS NOT NULL
),
calendar AS (
    SELECT zoo_id, unnest(generate_series(min(day), (SELECT max(day) FROM moves), INTERVAL 1 DAY))::DATE AS day
    FROM movements GROUP BY zoo_id
),
days AS (
    SELECT zoo_id, day AS report_day,
           coalesce(sum(arrives), 0)::BIGINT AS n_arrivals, coalesce(sum(departs), 0)::BIGINT AS n_departures
    FROM calendar LEFT JOIN movements USING (zoo_id, day) GROUP BY zoo_id, day
)
SELECT *, (sum(n_arrivals - n_departures) OVER (PARTITION BY zoo_id ORDER BY report_day))::BIGINT AS n_animals
FROM days
"""
