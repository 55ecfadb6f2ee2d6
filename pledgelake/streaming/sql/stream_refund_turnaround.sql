SELECT q.seq, q.email, q.pid, d.seq AS answer_seq, d.accepted,
       (epoch_us(d.sent) - epoch_us(q.sent)) // 1000000 AS wait_seconds
FROM submissions q
LEFT JOIN (FROM submissions WHERE action = 'decide_refund') d
  ON d.email = q.email AND d.pid = q.pid AND d.sent BETWEEN q.sent AND q.sent + INTERVAL 14 DAY
WHERE q.action = 'request_refund' AND q.email IS NOT NULL AND q.pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY d.sent, d.seq) = 1
