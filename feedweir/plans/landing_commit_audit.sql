-- The landed files against their commit log, in DuckDB's dialect.
SELECT file_id,
       CASE WHEN lines IS NULL THEN 'missing' WHEN batch_no IS NULL THEN 'orphan' ELSE 'committed' END
           AS file_state,
       coalesce(lines, 0) AS line_count,
       batch_no
FROM (SELECT file_id, count(*) AS lines FROM landing_lines GROUP BY file_id)
FULL JOIN (SELECT DISTINCT file_id, batch_no FROM landing_commits) USING (file_id)
