WITH added AS (
    SELECT email, id, amount FROM backs
    UNION ALL
    SELECT s.email, s.pid, arg_min(s.amount, s.seq)
    FROM submissions s
    JOIN projects p ON p.id = s.pid AND s.backing BETWEEN p.created AND p.deadline
    JOIN rewards r ON r.id = s.pid AND r.name = s.name AND s.amount >= r.min_amt
    ANTI JOIN backs b ON b.email = s.email AND b.id = s.pid
    WHERE s.action = 'add_pledge' AND s.email IN (SELECT email FROM backers)
    GROUP BY s.email, s.pid
), edits AS (
    SELECT s.email, s.pid AS id, arg_max(s.amount, s.seq) AS amount
    FROM submissions s
    JOIN projects p ON p.id = s.pid AND s.request > p.deadline
    JOIN rewards r ON r.id = s.pid AND r.name = s.name
    WHERE s.action = 'edit_pledge' AND s.backing IS NOT NULL AND s.amount > 0
      AND p.goal <= (SELECT sum(amount) FROM added WHERE added.id = p.id)
    GROUP BY s.email, s.pid
), deleted AS (
    SELECT email, pid AS id FROM submissions ANTI JOIN refunds USING (email, pid)
    WHERE action = 'delete' AND target = 'backs'
), remaining AS (
    SELECT email, id, coalesce(edits.amount, added.amount) AS amount
    FROM added LEFT JOIN edits USING (email, id) ANTI JOIN deleted USING (email, id)
), totals AS (
    SELECT id, count(*) AS pledges, sum(amount)::DECIMAL(28,2) AS total FROM remaining GROUP BY id
), requested AS (
    SELECT p.id, count(DISTINCT s.seq) AS requests
    FROM submissions s
    JOIN remaining b ON b.email = s.email AND b.id = s.pid
    JOIN projects p ON p.id = s.pid AND s.request > p.deadline
    JOIN totals t ON t.id = s.pid AND t.total >= p.goal
    WHERE s.action = 'request_refund'
    GROUP BY p.id
)
SELECT id, pledges, total, total >= goal AS funded, coalesce(requests, 0) AS requests
FROM totals LEFT JOIN projects USING (id) LEFT JOIN requested USING (id)
