SELECT date_trunc('hour', sent) AS hour, coalesce(action, '(none)') AS action,
       count(*) AS deliveries, count(DISTINCT seq) AS writes, max(seq) AS last_seq
FROM submissions GROUP BY 1, 2
