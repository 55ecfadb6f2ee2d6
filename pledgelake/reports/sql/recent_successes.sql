SELECT id, ptype, deadline, total
FROM projects
JOIN (SELECT id, sum(amount)::DECIMAL(28,2) AS total FROM backs GROUP BY id) USING (id)
WHERE total >= goal AND DATE '2025-06-01' - deadline BETWEEN 1 AND 30
