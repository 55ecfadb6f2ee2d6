SELECT s.email, s.pid, s.seq, s.request, s.request - p.deadline > 90 AS late, b.request AS replaced
FROM submissions s
JOIN (SELECT *, sum(amount) OVER (PARTITION BY id) AS total FROM backs) b
  ON b.email = s.email AND b.id = s.pid
JOIN projects p ON p.id = s.pid
WHERE s.action = 'request_refund' AND b.total >= p.goal AND s.request > p.deadline
QUALIFY row_number() OVER (PARTITION BY s.email, s.pid ORDER BY s.seq DESC) = 1
