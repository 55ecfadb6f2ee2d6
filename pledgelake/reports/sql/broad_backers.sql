WITH support AS (
    SELECT b.email, p.ptype FROM backs b JOIN projects p USING (id)
    WHERE DATE '2025-06-01' - p.deadline BETWEEN 1 AND 30
    QUALIFY sum(b.amount) OVER (PARTITION BY id) >= p.goal
)
SELECT email, count(*) AS projects, count(DISTINCT ptype) AS types
FROM support JOIN backers USING (email) JOIN verifies USING (email)
WHERE verified <= DATE '2025-06-01'
GROUP BY email HAVING projects >= 5 AND types >= 3
