SELECT b.email, b.id, b.amount,
       CASE WHEN p.id IS NULL THEN 'no_project'
            WHEN r.decided <= DATE '2025-06-01' THEN if(r.accepted, 'refunded', 'refund_rejected')
            WHEN b.request <= DATE '2025-06-01' THEN 'refund_pending'
            WHEN p.deadline >= DATE '2025-06-01' THEN 'open'
            WHEN sum(b.amount) OVER (PARTITION BY b.id) >= p.goal THEN 'collected'
            ELSE 'unfunded' END AS status
FROM backs b
LEFT JOIN projects p ON p.id = b.id
LEFT JOIN refunds r ON r.email = b.email AND r.pid = b.id
QUALIFY b.backing <= DATE '2025-06-01'
