WITH tiers AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY min_amt)::INT AS tier,
           (SELECT min(o.min_amt) FROM rewards o WHERE o.id = r.id AND o.min_amt > r.min_amt)
               AS next_min
    FROM rewards r
)
SELECT id, name, tier, count(amount) AS pledges,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total,
       coalesce(sum(amount - min_amt), 0)::DECIMAL(28,2) AS extra,
       count(*) FILTER (amount >= next_min) AS could_upgrade
FROM tiers LEFT JOIN backs USING (id, name)
GROUP BY id, name, tier
