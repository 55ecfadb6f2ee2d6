WITH running AS (
    SELECT id, backing, sum(amount) OVER (PARTITION BY id ORDER BY backing) AS raised
    FROM backs WHERE backing <= DATE '2025-06-01'
), timed AS (
    SELECT id, name, email, min(backing - created)::INT AS days
    FROM projects JOIN running USING (id)
    WHERE ptype = 'Tabletop' AND created < DATE '2025-06-01' AND raised >= goal
    GROUP BY id, name, email
)
SELECT row_number() OVER (ORDER BY days, id)::INT AS position, * FROM timed
ORDER BY position LIMIT 7
