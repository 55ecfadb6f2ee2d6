SELECT row_number() OVER (
           ORDER BY (amount * 100)::HUGEINT * 1000000000000000000
                    // (goal::DECIMAL(28,2) * 100)::HUGEINT DESC, deadline DESC, id
       )::INT AS position,
       id, name, email, amount
FROM projects
JOIN (SELECT id, sum(amount)::DECIMAL(28,2) AS amount FROM backs GROUP BY id) USING (id)
WHERE ptype = 'Tabletop' AND deadline <= DATE '2025-06-01'
ORDER BY position LIMIT 7
