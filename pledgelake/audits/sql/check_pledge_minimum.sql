SELECT s.seq, if(s.amount >= r.min_amt, 'accepted', 'skipped') AS outcome, r.min_amt,
       if(s.amount < r.min_amt, r.min_amt::DECIMAL(28,2) - s.amount, NULL)::DECIMAL(28,2)
           AS shortfall,
       (SELECT t.name FROM rewards t WHERE t.id = s.pid AND t.min_amt <= s.amount
        ORDER BY t.min_amt DESC, t.name LIMIT 1) AS best_reward
FROM (SELECT DISTINCT seq, name, pid, amount FROM submissions WHERE action = 'add_pledge') s
LEFT JOIN rewards r ON r.name = s.name AND r.id = s.pid
