WITH batch AS (
    SELECT DISTINCT seq, email, eid, email IS NULL OR eid IS NULL OR verified IS NULL AS has_null,
           email IN (SELECT email FROM users) AND eid IN (SELECT id FROM employees) AS linked
    FROM submissions WHERE action = 'add_verification'
), vetted AS (
    SELECT *,
        CASE WHEN has_null THEN 'not_null'
             WHEN email IN (SELECT email FROM verifies)
               OR seq > min(seq) FILTER (linked AND NOT has_null) OVER (PARTITION BY email)
                 THEN 'primary_key'
             WHEN NOT linked THEN 'foreign_key' ELSE 'ok' END AS reason
    FROM batch
)
SELECT seq, email, eid, if(reason = 'ok', 'accepted', 'failed') AS outcome, reason FROM vetted
