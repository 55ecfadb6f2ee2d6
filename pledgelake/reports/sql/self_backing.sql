WITH pledges AS (
    SELECT p.id, p.goal, b.amount,
           b.email = p.email OR (u.cc1 <> '' AND u.cc1 IN (c.cc1, c.cc2))
               OR (u.cc2 <> '' AND u.cc2 IN (c.cc1, c.cc2)) AS inside
    FROM backs b
    JOIN projects p ON p.id = b.id
    LEFT JOIN users u ON u.email = b.email
    LEFT JOIN users c ON c.email = p.email
)
SELECT id, count(*) FILTER (inside) AS inside_pledges,
       sum(amount) FILTER (inside)::DECIMAL(28,2) AS inside_total,
       sum(amount)::DECIMAL(28,2) AS total,
       total >= goal AND total - inside_total < goal AS decisive
FROM pledges GROUP BY id, goal HAVING inside_pledges > 0
