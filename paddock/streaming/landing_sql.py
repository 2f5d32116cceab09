"""DuckDB SQL for the expected final result of the landing query."""

PARCEL_LANDING_STREAM = """
SELECT DISTINCT seq, food_id, zoo_id, calories, record_ts, arrived_at::DATE AS arrival_day,
       CASE WHEN zoo_id IS NULL THEN 'no_zoo' WHEN calories IS NULL THEN 'no_calories' ELSE 'ok' END AS verdict
FROM food_parcels
"""
