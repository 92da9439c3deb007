-- Messages sent over ten minutes before a newer one ahead of them, in DuckDB's dialect.
SELECT *, (epoch_us(newest_before) - epoch_us(sent_at)) // 1000000 AS late_seconds
FROM (
    SELECT topic, partition_no, msg_offset, sent_at,
           max(sent_at) OVER (
               PARTITION BY topic, partition_no ORDER BY msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM patient_messages
)
WHERE sent_at < newest_before - INTERVAL 600 SECOND
