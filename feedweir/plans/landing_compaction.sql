-- The lines that compaction must keep, with their day, in DuckDB's dialect.
SELECT commit_day, line_text
FROM landing_lines
JOIN (SELECT DISTINCT file_id, committed_at::DATE AS commit_day FROM landing_commits) USING (file_id)
