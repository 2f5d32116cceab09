"""DuckDB reference SQL for the ``ingest`` queries that do not decode records."""

DUMP_LATEST_PER_KEY = """
SELECT topic, hex(key_bytes) AS key_hex, hex(arg_max_null(value_bytes, seq)) AS value_hex,
       max(seq) AS seq, count(DISTINCT seq) - 1 AS n_replaced
FROM topic_dump
WHERE topic IN ('animals', 'fills') AND key_bytes IS NOT NULL
GROUP BY topic, key_bytes
HAVING value_hex IS NOT NULL
"""

DUMP_OFFSET_GAPS = """
SELECT topic, log_partition, log_offset + 1 AS first_missing, following_offset - 1 AS last_missing,
       following_offset - log_offset - 1 AS n_missing
FROM (
    SELECT *, lead(log_offset) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS following_offset
    FROM topic_dump
)
WHERE following_offset - log_offset > 1
"""

DUMP_SIZE_PROFILE = """
WITH sized AS (
    SELECT DISTINCT *, coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0) AS size
    FROM topic_dump
)
SELECT topic, log_partition, count(*) AS n_records, count(*) - count(value_bytes) AS n_null_values,
       min(size) AS min_bytes, max(size) AS max_bytes, sum(size)::BIGINT AS total_bytes,
       first(seq ORDER BY size DESC, seq) AS largest_seq
FROM sized
GROUP BY topic, log_partition
"""
