WITH vetted AS (
    SELECT DISTINCT pid,
        CASE WHEN pid NOT IN (SELECT id FROM projects) THEN 'skipped'
             WHEN pid IN (SELECT id FROM backs) THEN 'failed' ELSE 'accepted' END AS outcome
    FROM submissions WHERE action = 'delete' AND target = 'projects' AND pid IS NOT NULL
)
SELECT pid, outcome,
    if(outcome = 'accepted', (SELECT count(*) FROM rewards WHERE id = pid), 0) AS rewards_deleted,
    if(outcome = 'accepted', (SELECT count(*) FROM updates WHERE id = pid), 0) AS updates_deleted,
    if(outcome = 'failed', (SELECT count(*) FROM backs WHERE id = pid), 0) AS blocking_pledges
FROM vetted
