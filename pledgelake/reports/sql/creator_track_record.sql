WITH results AS (
    SELECT p.id, p.email, p.created, p.deadline, count(b.id) AS backers,
           coalesce(sum(b.amount) >= p.goal, false) AS funded
    FROM projects p LEFT JOIN backs b ON b.id = p.id
    GROUP BY p.id, p.email, p.created, p.deadline, p.goal
), pledges AS (
    SELECT b.email, b.id, b.backing, p.email AS creator FROM backs b JOIN projects p USING (id)
), comebacks AS (
    SELECT b.id FROM pledges b
    SEMI JOIN pledges o ON o.email = b.email AND o.creator = b.creator AND o.id <> b.id
                       AND o.backing < b.backing
)
SELECT id, email,
    (SELECT count(*) FROM results o WHERE o.email = r.email AND o.deadline < r.created)
        AS earlier_projects,
    (SELECT count(*) FROM results o WHERE o.email = r.email AND o.deadline < r.created AND o.funded)
        AS earlier_funded,
    backers,
    (SELECT count(*) FROM comebacks c WHERE c.id = r.id) AS returning_backers
FROM results r
