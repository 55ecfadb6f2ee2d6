WITH vetted AS (
    SELECT DISTINCT s.seq, s.email, s.pid, s.request, b.request AS stored_request,
        CASE WHEN b.id IS NULL THEN 'no_pledge'
             WHEN p.id IS NULL OR t.total < p.goal THEN 'unfunded'
             WHEN s.request IS NULL OR s.request <= p.deadline THEN 'too_early'
             ELSE 'ok' END AS reason
    FROM submissions s
    LEFT JOIN backs b ON b.email = s.email AND b.id = s.pid
    LEFT JOIN projects p ON p.id = s.pid
    LEFT JOIN (SELECT id, sum(amount) AS total FROM backs GROUP BY id) t ON t.id = s.pid
    WHERE s.action = 'request_refund'
)
SELECT seq, email, pid, if(reason = 'ok', 'accepted', 'skipped') AS outcome, reason,
       coalesce(arg_max(request, seq) FILTER (reason = 'ok') OVER (PARTITION BY email, pid),
                stored_request) AS final_request
FROM vetted
