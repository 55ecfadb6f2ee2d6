WITH batch AS (
    SELECT DISTINCT s.seq, s.pid, s.posted, s.message, u.id IS NOT NULL AS is_stored,
           s.posted IS NULL OR s.pid IS NULL OR s.message IS NULL AS has_null,
           s.pid IN (SELECT id FROM projects) AS linked
    FROM submissions s LEFT JOIN updates u ON u.id = s.pid AND u.posted = s.posted
    WHERE s.action = 'add_update'
), vetted AS (
    SELECT *,
        CASE WHEN has_null THEN 'not_null'
             WHEN is_stored
               OR seq > min(seq) FILTER (linked AND NOT has_null) OVER (PARTITION BY posted, pid)
                 THEN 'primary_key'
             WHEN NOT linked THEN 'foreign_key' ELSE 'ok' END AS reason
    FROM batch
)
SELECT seq, pid, posted, if(reason = 'ok', 'accepted', 'failed') AS outcome, reason,
       if(reason = 'ok', length(message), NULL)::INT AS chars
FROM vetted
