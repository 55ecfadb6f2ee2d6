WITH attempts AS (
    SELECT DISTINCT seq, email, sent, pid, amount
    FROM submissions WHERE action = 'add_pledge' AND email IS NOT NULL
), breaks AS (
    SELECT *, sent > lag(sent) OVER (PARTITION BY email ORDER BY sent) + INTERVAL 30 MINUTE AS fresh
    FROM attempts
), numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY email ORDER BY sent) AS visit FROM breaks
)
SELECT email, min(sent) AS started, max(sent) AS ended, count(*) AS attempts,
       count(DISTINCT pid) AS projects, coalesce(sum(amount), 0)::DECIMAL(28,2) AS offered
FROM numbered GROUP BY email, visit
