-- Headcount and pay by department and job title, in DuckDB's dialect.
WITH staff AS (
    SELECT nullif(lower(regexp_replace(dept, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '') AS dept,
           nullif(lower(regexp_replace(jobtitle, '^[\x00- ]+|[\x00- ]+$', '', 'g')), '') AS jobtitle,
           CASE WHEN salary > 0 THEN salary END AS pay
    FROM (SELECT DISTINCT * FROM employees)
)
SELECT dept, jobtitle,
       count(*) AS headcount,
       count(pay) AS paid_count,
       coalesce(sum(pay), 0)::DECIMAL(38, 0) AS total_salary,
       median(pay::DOUBLE) AS median_salary,
       coalesce(sum(pay), 0) / sum(sum(pay)) OVER (PARTITION BY dept) AS dept_pay_share
FROM staff
GROUP BY dept, jobtitle
