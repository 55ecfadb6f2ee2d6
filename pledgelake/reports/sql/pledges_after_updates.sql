WITH credited AS (
    SELECT id, amount,
        (SELECT max(posted) FROM updates u WHERE u.id = b.id AND posted::DATE < b.backing)
            AS pledge_post,
        (SELECT max(posted) FROM updates u WHERE u.id = b.id AND posted::DATE < b.request)
            AS request_post
    FROM backs b
)
SELECT id, posted, count(*) FILTER (pledge_post = posted) AS pledges,
       coalesce(sum(amount) FILTER (pledge_post = posted), 0)::DECIMAL(28,2) AS total,
       count(*) FILTER (request_post = posted) AS requests
FROM updates LEFT JOIN credited USING (id)
GROUP BY id, posted
