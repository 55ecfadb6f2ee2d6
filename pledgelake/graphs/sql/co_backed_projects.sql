WITH sized AS (
    SELECT email, id, count(*) OVER (PARTITION BY id) AS audience FROM backs
), pairs AS (
    SELECT a.id, b.id AS other_id, count(*) AS shared,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM sized a JOIN sized b ON b.email = a.email AND b.id <> a.id
    GROUP BY a.id, b.id, a.audience, b.audience HAVING count(*) >= 3
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, other_id)::INT AS position,
       other_id, shared, jaccard
FROM pairs QUALIFY position <= 5
