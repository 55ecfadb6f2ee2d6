WITH judged AS (
    SELECT DISTINCT s.seq, s.action,
        CASE WHEN s.action = 'edit_user' THEN 1 WHEN s.action = 'request_refund' THEN 2
             WHEN s.action IN ('edit_project', 'edit_pledge') THEN 3 END AS version,
        CASE WHEN s.action = 'edit_user' THEN
                 CASE WHEN u.email IS NULL THEN 'no_match'
                      WHEN s.name IS NULL OR s.cc1 IS NULL THEN 'not_null'
                      WHEN s.cc1 = s.cc2 THEN 'check' ELSE 'ok' END
             WHEN s.action = 'edit_project' THEN
                 CASE WHEN p.id IS NULL THEN 'no_match'
                      WHEN s.email || s.ptype || s.created || s.name || s.deadline || s.goal IS NULL
                          THEN 'not_null'
                      WHEN s.deadline < s.created OR s.goal <= 0 THEN 'check'
                      WHEN s.email NOT IN (SELECT email FROM creators)
                        OR s.ptype NOT IN (SELECT name FROM project_types) THEN 'foreign_key'
                      ELSE 'ok' END
             WHEN s.action IN ('request_refund', 'edit_pledge') THEN
                 CASE WHEN b.id IS NULL THEN 'no_pledge'
                      WHEN p.id IS NULL OR t.total < p.goal THEN 'unfunded'
                      WHEN s.request IS NULL OR s.request <= p.deadline THEN 'too_early'
                      WHEN s.action = 'request_refund' THEN 'ok'
                      WHEN s.name || s.backing || s.amount IS NULL THEN 'not_null'
                      WHEN s.amount <= 0 THEN 'check'
                      WHEN r.id IS NULL THEN 'foreign_key' ELSE 'ok' END
        END AS reason
    FROM submissions s
    LEFT JOIN users u ON u.email = s.email
    LEFT JOIN projects p ON p.id = s.pid
    LEFT JOIN rewards r ON r.id = s.pid AND r.name = s.name
    LEFT JOIN backs b ON b.email = s.email AND b.id = s.pid
    LEFT JOIN (SELECT id, sum(amount) AS total FROM backs GROUP BY id) t ON t.id = s.pid
)
SELECT seq, action, ['edit_user', 'request_refund', 'update_rows'][version] AS job, version,
       CASE WHEN reason = 'ok' THEN 'accepted'
            WHEN reason IN ('not_null', 'check', 'foreign_key') THEN 'failed'
            WHEN reason IS NOT NULL THEN 'skipped' END AS outcome,
       reason
FROM judged
