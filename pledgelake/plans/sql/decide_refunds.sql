WITH batch AS (
    SELECT DISTINCT s.seq, s.email, s.pid, s.accepted, r.pid IS NOT NULL AS is_stored,
        p.id IS NULL OR b.request - p.deadline > 90 AS late,
        CASE WHEN b.request IS NULL THEN 'no_request'
             WHEN s.decided < b.request THEN 'too_early'
             WHEN s.eid IS NULL OR s.decided IS NULL OR (s.accepted IS NULL AND NOT late)
                 THEN 'not_null' END AS before_key,
        CASE WHEN e.id IS NULL THEN 'foreign_key' END AS after_key
    FROM submissions s
    LEFT JOIN backs b ON b.email = s.email AND b.id = s.pid
    LEFT JOIN projects p ON p.id = s.pid
    LEFT JOIN refunds r ON r.email = s.email AND r.pid = s.pid
    LEFT JOIN employees e ON e.id = s.eid
    WHERE s.action = 'decide_refund'
), vetted AS (
    SELECT *, coalesce(
        before_key,
        CASE WHEN is_stored OR seq > min(seq) FILTER (coalesce(before_key, after_key) IS NULL)
                                     OVER (PARTITION BY email, pid) THEN 'primary_key' END,
        after_key, if(late, 'late', 'ok')) AS reason
    FROM batch
)
SELECT seq, email, pid,
       CASE WHEN reason = 'ok' THEN 'accepted' WHEN reason = 'late' THEN 'rewritten'
            WHEN reason IN ('no_request', 'too_early') THEN 'skipped' ELSE 'failed' END AS outcome,
       reason,
       CASE reason WHEN 'ok' THEN accepted WHEN 'late' THEN false END AS stored_accepted
FROM vetted
