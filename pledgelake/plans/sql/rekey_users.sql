WITH batch AS (
    SELECT DISTINCT seq, email, new_key FROM submissions WHERE action = 'rekey_user'
), vetted AS (
    SELECT *,
        CASE WHEN email IS NULL OR email NOT IN (SELECT email FROM users) THEN 'no_match'
             WHEN new_key IS NULL THEN 'not_null'
             WHEN count(*) OVER (PARTITION BY email) > 1
               OR count(*) OVER (PARTITION BY new_key) > 1 THEN 'conflict'
             WHEN new_key IN (SELECT email FROM users UNION SELECT email FROM backers
                              UNION SELECT email FROM creators) THEN 'primary_key'
             WHEN email IN (SELECT email FROM verifies UNION SELECT email FROM backs)
                 THEN 'foreign_key'
             ELSE 'ok' END AS reason
    FROM batch
), followers AS (
    SELECT email FROM backers UNION ALL SELECT email FROM creators
    UNION ALL SELECT email FROM projects
)
SELECT seq, email, new_key,
       CASE reason WHEN 'ok' THEN 'accepted' WHEN 'no_match' THEN 'skipped'
            ELSE 'failed' END AS outcome,
       reason,
       if(reason = 'ok', (SELECT count(*) FROM followers f WHERE f.email = v.email), 0) AS cascaded
FROM vetted v
