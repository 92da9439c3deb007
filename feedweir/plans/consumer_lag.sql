-- The messages that each consumer has yet to read in each partition, in DuckDB's dialect.
WITH committed AS (
    SELECT consumer, topic, partition_no, arg_max(next_offset, batch_no) AS next_offset
    FROM consumer_offsets
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS is_pending
    FROM (SELECT DISTINCT consumer, topic FROM consumer_offsets)
    JOIN patient_messages USING (topic)
    LEFT JOIN committed USING (consumer, topic, partition_no)
)
SELECT consumer, topic, partition_no, next_offset,
       count(*) FILTER (is_pending) AS pending,
       min(sent_at) FILTER (is_pending) AS oldest_pending_at
FROM compared
GROUP BY ALL
