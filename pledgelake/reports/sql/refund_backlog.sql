SELECT p.ptype,
       CASE WHEN DATE '2025-06-01' - b.request > 90 THEN '91+'
            WHEN DATE '2025-06-01' - b.request > 30 THEN '31-90' ELSE '0-30' END AS age_band,
       t.id AS eid, count(*) AS requests, sum(b.amount)::DECIMAL(28,2) AS amount,
       min(b.request) AS oldest, count(*) FILTER (b.request - p.deadline > 90) AS late
FROM backs b
JOIN projects p ON p.id = b.id
LEFT JOIN project_types t ON t.name = p.ptype
ANTI JOIN refunds r ON r.email = b.email AND r.pid = b.id
WHERE b.request <= DATE '2025-06-01'
GROUP BY 1, 2, 3
