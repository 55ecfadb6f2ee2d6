SELECT s.email, s.pid, s.seq, s.name, s.backing, s.request, s.amount
FROM submissions s
JOIN projects p ON p.id = s.pid AND s.backing BETWEEN p.created AND p.deadline
JOIN rewards r ON r.id = s.pid AND r.name = s.name AND s.amount >= r.min_amt
JOIN backers k ON k.email = s.email
ANTI JOIN backs b ON b.email = s.email AND b.id = s.pid
WHERE s.action = 'add_pledge'
QUALIFY row_number() OVER (PARTITION BY s.email, s.pid ORDER BY s.seq) = 1
