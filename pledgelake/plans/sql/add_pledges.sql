WITH batch AS (
    SELECT DISTINCT s.seq, s.email, s.pid, b.id IS NOT NULL AS is_stored,
        CASE WHEN NOT coalesce(s.backing BETWEEN p.created AND p.deadline, false) THEN 'window'
             WHEN NOT coalesce(s.amount >= r.min_amt, false) THEN 'minimum'
             WHEN s.email IS NULL THEN 'not_null' END AS before_key,
        CASE WHEN s.email NOT IN (SELECT email FROM backers) THEN 'foreign_key' END AS after_key
    FROM submissions s
    LEFT JOIN projects p ON p.id = s.pid
    LEFT JOIN rewards r ON r.id = s.pid AND r.name = s.name
    LEFT JOIN backs b ON b.id = s.pid AND b.email = s.email
    WHERE s.action = 'add_pledge'
), vetted AS (
    SELECT *, coalesce(
        before_key,
        CASE WHEN is_stored OR seq > min(seq) FILTER (coalesce(before_key, after_key) IS NULL)
                                     OVER (PARTITION BY email, pid) THEN 'primary_key' END,
        after_key, 'ok') AS reason
    FROM batch
)
SELECT seq, email, pid,
       CASE WHEN reason = 'ok' THEN 'accepted'
            WHEN reason IN ('window', 'minimum') THEN 'skipped' ELSE 'failed' END AS outcome,
       reason
FROM vetted
