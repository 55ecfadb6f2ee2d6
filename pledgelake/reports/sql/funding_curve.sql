WITH calendar AS (
    SELECT id, goal,
           created + unnest(range(least(deadline, DATE '2025-06-01') - created + 1))::INT AS day
    FROM projects
)
SELECT id, day,
       coalesce(sum(amount) FILTER (backing = day), 0)::DECIMAL(28,2) AS pledged,
       coalesce(sum(amount) FILTER (backing <= day), 0)::DECIMAL(28,2) AS running_total,
       running_total >= goal AS funded
FROM calendar LEFT JOIN backs USING (id)
GROUP BY id, day, goal
