WITH batch AS (
    SELECT DISTINCT seq, name, new_key FROM submissions WHERE action = 'rekey_type'
), vetted AS (
    SELECT *,
        CASE WHEN name IS NULL OR name NOT IN (SELECT name FROM project_types) THEN 'no_match'
             WHEN new_key IS NULL THEN 'not_null'
             WHEN count(*) OVER (PARTITION BY name) > 1
               OR count(*) OVER (PARTITION BY new_key) > 1 THEN 'conflict'
             WHEN new_key IN (SELECT name FROM project_types) THEN 'primary_key'
             ELSE 'ok' END AS reason
    FROM batch
)
SELECT seq, name, new_key,
       CASE reason WHEN 'ok' THEN 'accepted' WHEN 'no_match' THEN 'skipped'
            ELSE 'failed' END AS outcome,
       reason,
       if(reason = 'ok', (SELECT count(*) FROM projects p WHERE p.ptype = v.name), 0) AS cascaded
FROM vetted v
