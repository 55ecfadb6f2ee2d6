WITH pledges AS (
    SELECT b.email, b.amount, b.backing, p.ptype, r.accepted,
           sum(b.amount) OVER (PARTITION BY b.id) >= p.goal AS funded,
           sum(b.amount) OVER (PARTITION BY b.email, p.ptype) AS to_type
    FROM backs b
    JOIN projects p ON p.id = b.id
    LEFT JOIN refunds r ON r.email = b.email AND r.pid = b.id
)
SELECT email, count(amount) AS pledges, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total,
       count(*) FILTER (funded) AS funded_pledges,
       coalesce(sum(amount) FILTER (accepted), 0)::DECIMAL(28,2) AS refunded,
       min(backing) AS first_backing, max(backing) AS last_backing,
       first(ptype ORDER BY to_type DESC, ptype) AS favourite_type
FROM backers LEFT JOIN pledges USING (email)
GROUP BY email
