WITH support AS (
    SELECT b.email, b.amount, p.ptype FROM backs b JOIN projects p USING (id)
    WHERE DATE '2025-06-01' - p.deadline BETWEEN 1 AND 30
    QUALIFY sum(b.amount) OVER (PARTITION BY id) >= p.goal
), barred AS (
    SELECT email FROM backs WHERE request >= DATE '2025-05-02'
    UNION SELECT email FROM refunds WHERE decided >= DATE '2025-05-02'
)
SELECT email, name
FROM support JOIN backers USING (email) JOIN users USING (email) JOIN verifies USING (email)
WHERE verified <= DATE '2025-06-01'
GROUP BY email, name
HAVING count(*) >= 5 AND count(DISTINCT ptype) >= 3
    OR sum(amount) >= 1500 AND email NOT IN (FROM barred)
ORDER BY email
