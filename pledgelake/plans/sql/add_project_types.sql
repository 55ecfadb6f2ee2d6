WITH batch AS (
    SELECT DISTINCT seq, name, eid, eid IN (SELECT id FROM employees) AS linked
    FROM submissions WHERE action = 'add_type'
), vetted AS (
    SELECT *,
        CASE WHEN name IS NULL OR eid IS NULL THEN 'not_null'
             WHEN name IN (SELECT name FROM project_types)
               OR seq > min(seq) FILTER (linked) OVER (PARTITION BY name) THEN 'primary_key'
             WHEN NOT linked THEN 'foreign_key' ELSE 'ok' END AS reason
    FROM batch
)
SELECT seq, name, eid, if(reason = 'ok', 'accepted', 'failed') AS outcome, reason FROM vetted
