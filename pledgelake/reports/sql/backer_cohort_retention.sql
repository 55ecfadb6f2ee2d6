WITH cohorts AS (
    SELECT email, date_trunc('month', min(backing))::DATE AS cohort FROM backs GROUP BY email
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM cohorts
)
SELECT cohort, date_diff('month', cohort, backing)::INT AS months_after,
       count(DISTINCT email) AS active, sum(amount)::DECIMAL(28,2) AS total, cohort_size,
       active / cohort_size AS retention
FROM backs JOIN sized USING (email)
GROUP BY cohort, months_after, cohort_size
