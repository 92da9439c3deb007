-- The messages that relaying every fetched body gives, in DuckDB's dialect.
SELECT NULL::VARCHAR AS msg_key, body AS msg_value
FROM feed_polls
WHERE http_status = 200 AND body IS NOT NULL
