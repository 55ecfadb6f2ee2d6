WITH vetted AS (
    SELECT DISTINCT s.seq, s.email, s.pid, s.amount, b.amount AS stored_amount,
        CASE WHEN b.id IS NULL THEN 'no_pledge'
             WHEN p.id IS NULL OR t.total < p.goal THEN 'unfunded'
             WHEN s.request IS NULL OR s.request <= p.deadline THEN 'too_early'
             WHEN s.name IS NULL OR s.backing IS NULL OR s.amount IS NULL THEN 'not_null'
             WHEN s.amount <= 0 THEN 'check'
             WHEN r.id IS NULL THEN 'foreign_key'
             ELSE 'ok' END AS reason
    FROM submissions s
    LEFT JOIN backs b ON b.email = s.email AND b.id = s.pid
    LEFT JOIN projects p ON p.id = s.pid
    LEFT JOIN rewards r ON r.id = s.pid AND r.name = s.name
    LEFT JOIN (SELECT id, sum(amount) AS total FROM backs GROUP BY id) t ON t.id = s.pid
    WHERE s.action = 'edit_pledge'
)
SELECT seq, email, pid,
       CASE WHEN reason = 'ok' THEN 'accepted'
            WHEN reason IN ('no_pledge', 'unfunded', 'too_early') THEN 'skipped'
            ELSE 'failed' END AS outcome,
       reason,
       coalesce(arg_max(amount, seq) FILTER (reason = 'ok') OVER (PARTITION BY email, pid),
                stored_amount) AS final_amount
FROM vetted
