SELECT id, ptype, deadline, goal, total, total >= goal AS funded
FROM projects
JOIN (SELECT id, sum(amount)::DECIMAL(28,2) AS total FROM backs GROUP BY id) USING (id)
