WITH running AS (
    SELECT DISTINCT id, created, goal, backing,
           sum(amount) OVER (PARTITION BY id ORDER BY backing) AS so_far
    FROM backs JOIN projects USING (id)
)
SELECT u.id, posted, arg_max(so_far, backing)::DECIMAL(28,2) AS total,
       min(backing) FILTER (so_far >= goal) AS reached, (reached - min(created))::INT AS days
FROM updates u LEFT JOIN running r ON r.id = u.id AND backing <= posted::DATE
GROUP BY u.id, posted
