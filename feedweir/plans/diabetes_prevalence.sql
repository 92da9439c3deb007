-- Diabetes prevalence with all subtotals, in DuckDB's dialect.
WITH labelled AS (
    SELECT nullif(lower(regexp_replace(gender, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '') AS gender,
           CASE WHEN age BETWEEN 0 AND 120 AND NOT isnan(age) THEN floor(age / 10) * 10 END::INTEGER
               AS age_band,
           nullif(lower(regexp_replace(smoking_history, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '')
               AS smoking_history,
           CASE WHEN hba1c_level BETWEEN 2 AND 20 AND NOT isnan(hba1c_level) THEN hba1c_level END
               AS hba1c,
           diabetes
    FROM (SELECT DISTINCT * FROM patients WHERE diabetes IN (0, 1))
)
SELECT grouping(gender, age_band, smoking_history)::INTEGER AS rolled_up,
       gender, age_band, smoking_history,
       count(*) AS patient_count,
       sum(diabetes)::BIGINT AS cases,
       avg(diabetes) AS prevalence,
       avg(hba1c) AS mean_hba1c
FROM labelled
GROUP BY CUBE (gender, age_band, smoking_history)
HAVING count(*) > 0
