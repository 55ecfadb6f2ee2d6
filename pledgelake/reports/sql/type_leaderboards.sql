WITH running AS (
    SELECT id, backing, amount, sum(amount) OVER (PARTITION BY id ORDER BY backing) AS raised
    FROM backs
), results AS (
    SELECT id, ptype, created, deadline, goal, sum(amount)::DECIMAL(28,2) AS amount,
           min(backing - created) FILTER (raised >= goal AND backing <= DATE '2025-06-01')::INT
               AS days
    FROM projects JOIN running USING (id)
    GROUP BY id, ptype, created, deadline, goal
)
SELECT ptype, 'success' AS board,
       row_number() OVER (
           PARTITION BY ptype
           ORDER BY (amount * 100)::HUGEINT * 1000000000000000000
                    // (goal::DECIMAL(28,2) * 100)::HUGEINT DESC, deadline DESC, id
       )::INT AS position,
       id, amount, days
FROM results WHERE deadline <= DATE '2025-06-01' QUALIFY position <= 7
UNION ALL
SELECT ptype, 'popular', row_number() OVER (PARTITION BY ptype ORDER BY days, id)::INT AS position,
       id, amount, days
FROM results WHERE created < DATE '2025-06-01' AND days IS NOT NULL QUALIFY position <= 7
