WITH RECURSIVE peel(step, email, id, amount, thick) AS (
    SELECT 0, email, id, amount,
           count(*) OVER (PARTITION BY email) >= 5 AND count(*) OVER (PARTITION BY id) >= 5
    FROM backs
    UNION ALL
    SELECT step + 1, email, id, amount,
           count(*) OVER (PARTITION BY email) >= 5 AND count(*) OVER (PARTITION BY id) >= 5
    FROM (FROM peel QUALIFY thick AND NOT bool_and(thick) OVER ())
), core AS (
    FROM peel QUALIFY bool_and(thick) OVER (PARTITION BY step)
)
SELECT id, count(*) AS core_backers, sum(amount)::DECIMAL(28,2) AS core_total,
       (SELECT count(*) FROM backs WHERE backs.id = core.id) AS all_backers
FROM core GROUP BY id
