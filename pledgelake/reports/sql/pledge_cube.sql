WITH pledges AS (
    SELECT p.ptype, k.country, date_trunc('month', b.backing)::DATE AS month, b.email, b.amount,
           c.country <> k.country AS abroad
    FROM backs b
    JOIN projects p ON p.id = b.id
    JOIN backers k ON k.email = b.email
    LEFT JOIN creators c ON c.email = p.email
)
SELECT ptype, country, month, count(*) AS pledges, count(DISTINCT email) AS backers,
       sum(amount)::DECIMAL(28,2) AS total,
       coalesce(sum(amount) FILTER (abroad), 0)::DECIMAL(28,2) AS cross_border
FROM pledges GROUP BY CUBE (ptype, country, month) HAVING count(*) > 0
