SELECT b.email, b.id AS pid, (SELECT min(id) FROM employees) AS eid,
       DATE '2025-06-01' AS decided, false AS accepted
FROM backs b
JOIN projects p ON p.id = b.id
ANTI JOIN refunds r ON r.email = b.email AND r.pid = b.id
WHERE b.request - p.deadline > 90 AND b.request <= DATE '2025-06-01'
