"""DuckDB SQL for the expected final results of the queries in ``tables``."""

from paddock.plans.inputs_sql import PAIRS_CTE
from paddock.plans.rosters_sql import ANIMAL_TABLE

ANIMAL_TABLE_UPSERT_STREAM = ANIMAL_TABLE

ZOO_ANIMAL_TABLE_STREAM = (
    f"WITH {PAIRS_CTE} SELECT zoo_id, animal_id, max_calories, seq FROM pairs"
)

ZOO_HOURLY_SUPPLY_STREAM = """
SELECT zoo_id, date_trunc('hour', record_ts) AS hour_start, count(*) AS n_parcels,
       sum(calories)::BIGINT AS total_calories
FROM (SELECT DISTINCT * FROM food_parcels)
WHERE zoo_id IS NOT NULL AND calories IS NOT NULL AND record_ts IS NOT NULL
GROUP BY ALL
"""
