WITH placed AS (
    SELECT DISTINCT s.seq, s.pid, s.backing, p.created, p.deadline,
        CASE WHEN p.id IS NULL THEN 'no_project' WHEN s.backing IS NULL THEN 'no_date'
             WHEN s.backing < p.created THEN 'early' WHEN s.backing > p.deadline THEN 'late'
             ELSE 'ok' END AS reason
    FROM submissions s LEFT JOIN projects p ON p.id = s.pid
    WHERE s.action = 'add_pledge'
)
SELECT seq, pid, if(reason = 'ok', 'accepted', 'skipped') AS outcome, reason,
       CASE reason WHEN 'early' THEN created - backing WHEN 'late' THEN backing - deadline
            WHEN 'ok' THEN 0 END::INT AS days_off
FROM placed
