WITH running AS (
    SELECT id, backing,
           sum(amount) OVER (PARTITION BY id ORDER BY backing)::DECIMAL(28,2) AS total_then,
           sum(amount) OVER (PARTITION BY id)::DECIMAL(28,2) AS total,
           count(*) OVER (PARTITION BY id) AS pledges
    FROM backs
)
SELECT id, backing AS reached, total_then, total, pledges
FROM running JOIN projects USING (id)
WHERE total_then >= goal
QUALIFY row_number() OVER (PARTITION BY id ORDER BY backing) = 1
