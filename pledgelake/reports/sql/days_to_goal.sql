WITH running AS (
    SELECT id, backing, sum(amount) OVER (PARTITION BY id ORDER BY backing) AS raised
    FROM backs WHERE backing <= DATE '2025-06-01'
)
SELECT id, min(backing) FILTER (raised >= goal) AS reached, (reached - created)::INT AS days
FROM projects LEFT JOIN running USING (id)
GROUP BY id, created
