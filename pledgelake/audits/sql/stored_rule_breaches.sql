WITH pledges AS (
    SELECT b.*, p.created, p.deadline, p.goal, w.min_amt, r.decided, r.accepted,
           sum(b.amount) OVER (PARTITION BY b.id) AS total
    FROM backs b
    JOIN projects p ON p.id = b.id
    LEFT JOIN rewards w ON w.id = b.id AND w.name = b.name
    LEFT JOIN refunds r ON r.email = b.email AND r.pid = b.id
)
SELECT email, id, 'minimum' AS rule FROM pledges WHERE amount < min_amt
UNION ALL SELECT email, id, 'window' FROM pledges WHERE backing NOT BETWEEN created AND deadline
UNION ALL SELECT email, id, 'request_early' FROM pledges WHERE request <= deadline
UNION ALL SELECT email, id, 'request_unfunded' FROM pledges
          WHERE request IS NOT NULL AND total < goal
UNION ALL SELECT email, id, 'decision_unrequested' FROM pledges
          WHERE decided IS NOT NULL AND request IS NULL
UNION ALL SELECT email, id, 'decision_early' FROM pledges WHERE decided < request
UNION ALL SELECT email, id, 'late_accepted' FROM pledges WHERE accepted AND request - deadline > 90
