WITH known AS (
    SELECT b.email, b.id, b.request, p.deadline,
           sum(b.amount) OVER (PARTITION BY b.id) >= p.goal AS funded
    FROM backs b JOIN projects p ON p.id = b.id
), requested AS (
    SELECT k.email, k.id, coalesce(arg_max(s.request, s.seq), k.request) AS asked,
           asked - k.deadline > 90 AS late
    FROM known k
    LEFT JOIN submissions s ON s.action = 'request_refund' AND s.email = k.email
                           AND s.pid = k.id AND k.funded AND s.request > k.deadline
    GROUP BY k.email, k.id, k.request, k.deadline
), decisions AS (
    SELECT email, pid AS id, eid, decided, accepted, 'stored' AS source, 1 AS stage, 0 AS seq
    FROM refunds
    UNION ALL
    SELECT q.email, q.id, s.eid, s.decided, s.accepted AND NOT q.late, 'submitted', 2, s.seq
    FROM requested q JOIN submissions s ON s.email = q.email AND s.pid = q.id
    WHERE s.action = 'decide_refund' AND s.eid IN (SELECT id FROM employees)
      AND s.decided >= q.asked AND (s.accepted IS NOT NULL OR q.late)
    UNION ALL
    SELECT email, id, (SELECT min(id) FROM employees), DATE '2025-06-01', false, 'auto', 3, 0
    FROM requested WHERE late AND asked <= DATE '2025-06-01'
), standing AS (
    SELECT * FROM decisions
    QUALIFY row_number() OVER (PARTITION BY email, id ORDER BY stage, seq) = 1
)
SELECT email, id, asked AS request, eid, decided, accepted, coalesce(source, 'pending') AS source
FROM requested LEFT JOIN standing USING (email, id)
WHERE asked IS NOT NULL OR stage IS NOT NULL
