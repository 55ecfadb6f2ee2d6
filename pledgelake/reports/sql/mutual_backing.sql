WITH flows AS (
    SELECT b.email AS giver, p.email AS taker, sum(b.amount)::DECIMAL(28,2) AS amount,
           count(*) AS pledges, min(b.backing) AS first_day
    FROM backs b JOIN projects p USING (id) GROUP BY giver, taker
)
SELECT f.giver AS email_a, f.taker AS email_b, f.amount AS a_to_b, g.amount AS b_to_a,
       f.pledges + g.pledges AS pledges, greatest(f.first_day, g.first_day) AS since
FROM flows f JOIN flows g ON g.giver = f.taker AND g.taker = f.giver
WHERE f.giver < f.taker
