WITH running AS (
    SELECT id, backing, amount, sum(amount) OVER (PARTITION BY id ORDER BY backing) AS raised
    FROM backs
), results AS (
    SELECT id, name, email, created, deadline, sum(amount)::DECIMAL(28,2) AS amount,
           min(backing - created) FILTER (raised >= goal AND backing <= DATE '2025-03-01')::INT
               AS days
    FROM projects JOIN running USING (id)
    WHERE ptype = 'Gadgets'
    GROUP BY id, name, email, created, deadline
), fastest AS (
    SELECT id FROM results WHERE created < DATE '2025-03-01' AND days IS NOT NULL
    ORDER BY days, id LIMIT 3
)
SELECT id, name, email, amount, days, id IN (FROM fastest) AS popular
FROM results WHERE deadline <= DATE '2025-03-01'
