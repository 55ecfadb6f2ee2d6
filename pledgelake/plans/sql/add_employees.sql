WITH batch AS (
    SELECT DISTINCT seq, eid, name, salary FROM submissions WHERE action = 'add_employee'
), vetted AS (
    SELECT *,
        CASE WHEN eid IS NULL OR name IS NULL OR salary IS NULL THEN 'not_null'
             WHEN salary <= 0 THEN 'check'
             WHEN eid IN (SELECT id FROM employees)
               OR seq > min(seq) FILTER (name IS NOT NULL AND salary > 0) OVER (PARTITION BY eid)
                 THEN 'primary_key'
             ELSE 'ok' END AS reason
    FROM batch
)
SELECT seq, eid, if(reason = 'ok', 'accepted', 'failed') AS outcome, reason FROM vetted
