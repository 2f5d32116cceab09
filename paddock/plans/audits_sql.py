"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``audits``."""

from paddock.plans.inputs_sql import SAVED_TOTALS_CTE

OUTCOME_LEDGER_AUDIT = """
WITH ledger AS (
    SELECT *, seq > min(seq) OVER (PARTITION BY food_id, zoo_id, calories, animal_id, fill) AS again
    FROM (SELECT DISTINCT * FROM past_outcomes)
),
checked AS (
    SELECT *,
           CASE WHEN again THEN NULL WHEN animal_id = -1 THEN 0
                ELSE calories + lag(fill::BIGINT, 1, 0) OVER (PARTITION BY zoo_id, animal_id, again ORDER BY seq)
           END AS expected_fill
    FROM ledger
)
SELECT seq, zoo_id, animal_id, fill::BIGINT AS fill, expected_fill,
       CASE WHEN again THEN 'republished' WHEN animal_id != -1 AND fill = calories THEN 'reset'
            ELSE 'jump' END AS finding
FROM checked
WHERE fill IS DISTINCT FROM expected_fill
"""

OPENING_FILL_RECONCILE = f"""
WITH {SAVED_TOTALS_CTE},
published AS (
    SELECT zoo_id, animal_id, arg_max(fill, seq)::BIGINT AS fill
    FROM past_outcomes WHERE animal_id != -1 GROUP BY ALL
)
SELECT zoo_id, animal_id, s.fill AS saved_fill, p.fill AS published_fill,
       CASE WHEN s.fill IS NULL THEN 'not_saved' WHEN p.fill IS NULL THEN 'not_published'
            WHEN s.fill < p.fill THEN 'behind' ELSE 'ahead' END AS verdict
FROM saved_totals s FULL JOIN published p USING (zoo_id, animal_id)
WHERE s.fill IS DISTINCT FROM p.fill
"""

PARCEL_DISORDER_REPORT = """
WITH parcels AS (
    SELECT zoo_id, epoch_us(max(record_ts) OVER (PARTITION BY zoo_id ORDER BY seq)) - epoch_us(record_ts) AS behind
    FROM (SELECT DISTINCT * FROM food_parcels WHERE zoo_id IS NOT NULL AND record_ts IS NOT NULL)
)
SELECT zoo_id, count(*) AS n_parcels, count(*) FILTER (behind > 0) AS n_overtaken,
       count(*) FILTER (behind > 3600000000) AS n_over_hour, max(behind) AS max_behind_us
FROM parcels
GROUP BY zoo_id
"""
