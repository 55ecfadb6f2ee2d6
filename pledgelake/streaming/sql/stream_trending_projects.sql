WITH attempts AS (
    SELECT DISTINCT seq, pid, amount,
           time_bucket(INTERVAL 6 HOUR, sent) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM submissions WHERE action = 'add_pledge' AND pid IS NOT NULL AND amount > 0
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, sum(amount) DESC, pid)
           ::INT AS position,
       pid, count(*) AS attempts, sum(amount)::DECIMAL(28,2) AS offered
FROM attempts GROUP BY window_start, pid
QUALIFY position <= 7
