WITH months AS (
    SELECT number, (DATE '2024-01-01' + to_months(number::INT))::DATE AS as_of
    FROM range(18) AS numbers(number)
), support AS (
    SELECT b.email, b.amount, p.ptype, p.deadline FROM backs b JOIN projects p USING (id)
    QUALIFY sum(b.amount) OVER (PARTITION BY id) >= p.goal
), totals AS (
    SELECT number, as_of, email, count(*) >= 5 AND count(DISTINCT ptype) >= 3 AS broad,
           sum(amount) AS total
    FROM support
    JOIN months ON as_of - deadline BETWEEN 1 AND 30
    JOIN backers USING (email) JOIN users USING (email) JOIN verifies USING (email)
    WHERE verified <= as_of
    GROUP BY number, as_of, email
), refund_days AS (
    SELECT email, request AS day FROM backs UNION ALL SELECT email, decided FROM refunds
), listed AS (
    SELECT *, total >= 1500 AND NOT EXISTS (
        FROM refund_days r WHERE r.email = t.email AND r.day >= t.as_of - 30) AS high_value
    FROM totals t
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY email ORDER BY number) AS run
    FROM listed WHERE broad OR high_value
)
SELECT as_of, email, broad, high_value,
       row_number() OVER (PARTITION BY email, run ORDER BY number)::INT AS streak
FROM runs
