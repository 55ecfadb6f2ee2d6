WITH calendar AS (
    SELECT *, created + unnest(range(least(deadline, DATE '2025-06-01') - created + 1))::INT AS day
    FROM projects
)
SELECT ptype, day, count(*) AS open_projects, sum(goal)::DECIMAL(28,2) AS open_goal,
       count(*) FILTER (created = day) AS launched, count(*) FILTER (deadline = day) AS closing
FROM calendar GROUP BY ptype, day
