-- Runs of missing offsets in each partition, in DuckDB's dialect.
SELECT topic, partition_no, previous + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - previous - 1 AS missing_count
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS previous
    FROM patient_messages
)
WHERE msg_offset > previous + 1
