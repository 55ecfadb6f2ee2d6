WITH owing AS (
    SELECT id, created, least(DATE '2025-06-01', deadline + 90) AS last_day,
           count(*) FILTER (request <= DATE '2025-06-01') AS requests
    FROM projects JOIN backs USING (id)
    WHERE deadline < DATE '2025-06-01'
    GROUP BY id, created, deadline, goal HAVING sum(amount) >= goal
), posts AS (
    SELECT id, posted::DATE AS mark FROM owing JOIN updates USING (id)
    WHERE posted::DATE BETWEEN created AND last_day
), gaps AS (
    SELECT id, mark, (lead(mark) OVER (PARTITION BY id ORDER BY mark) - mark)::INT AS gap
    FROM (FROM posts UNION SELECT id, created FROM owing UNION SELECT id, last_day FROM owing)
)
SELECT id, gap AS longest_gap, mark AS gap_start,
       (SELECT count(*) FROM posts WHERE posts.id = gaps.id) AS posts, requests
FROM gaps JOIN owing USING (id)
WHERE gap > 30
QUALIFY row_number() OVER (PARTITION BY id ORDER BY gap DESC, mark) = 1
