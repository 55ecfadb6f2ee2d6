WITH sums AS (
    SELECT p.id, p.email, p.deadline, p.goal,
        coalesce(sum(b.amount), 0)::DECIMAL(28,2) AS gross,
        coalesce(sum(b.amount) FILTER (r.accepted), 0)::DECIMAL(28,2) AS refunded,
        coalesce(sum(b.amount) FILTER (r.pid IS NULL AND b.request <= DATE '2025-06-01'
                                       AND b.request <= p.deadline + 90), 0)::DECIMAL(28,2) AS held
    FROM projects p
    LEFT JOIN backs b ON b.id = p.id
    LEFT JOIN refunds r ON r.email = b.email AND r.pid = b.id AND r.decided <= DATE '2025-06-01'
    WHERE p.deadline < DATE '2025-06-01'
    GROUP BY p.id, p.email, p.deadline, p.goal
)
SELECT id, email, gross, gross >= goal AS funded, refunded, held,
       if(funded, gross - refunded - held, 0)::DECIMAL(28,2) AS payout,
       NOT funded OR (DATE '2025-06-01' - deadline > 90 AND held = 0) AS settled
FROM sums
