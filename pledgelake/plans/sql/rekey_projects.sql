WITH batch AS (
    SELECT DISTINCT seq, pid, new_pid FROM submissions WHERE action = 'rekey_project'
), vetted AS (
    SELECT *,
        CASE WHEN pid IS NULL OR pid NOT IN (SELECT id FROM projects) THEN 'no_match'
             WHEN new_pid IS NULL THEN 'not_null'
             WHEN count(*) OVER (PARTITION BY pid) > 1
               OR count(*) OVER (PARTITION BY new_pid) > 1 THEN 'conflict'
             WHEN new_pid IN (SELECT id FROM projects UNION SELECT id FROM rewards
                              UNION SELECT id FROM updates) THEN 'primary_key'
             WHEN pid IN (SELECT id FROM backs) THEN 'foreign_key'
             ELSE 'ok' END AS reason
    FROM batch
)
SELECT seq, pid, new_pid,
       CASE reason WHEN 'ok' THEN 'accepted' WHEN 'no_match' THEN 'skipped'
            ELSE 'failed' END AS outcome,
       reason,
       if(reason = 'ok', (SELECT count(*) FROM rewards WHERE id = pid), 0) AS rewards_moved,
       if(reason = 'ok', (SELECT count(*) FROM updates WHERE id = pid), 0) AS updates_moved
FROM vetted
