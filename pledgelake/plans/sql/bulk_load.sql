WITH writes AS (
    SELECT DISTINCT * FROM submissions
), new_users AS (
    SELECT * FROM writes
    WHERE action = 'add_user' AND email IS NOT NULL AND name IS NOT NULL AND cc1 IS NOT NULL
      AND cc1 IS DISTINCT FROM cc2 AND country IS NOT NULL
      AND (kind = 'CREATOR' OR kind IN ('BACKER', 'BOTH')
           AND street IS NOT NULL AND num IS NOT NULL AND zip IS NOT NULL)
      AND email NOT IN (SELECT email FROM users UNION SELECT email FROM backers
                        UNION SELECT email FROM creators)
    QUALIFY seq = min(seq) OVER (PARTITION BY email)
), new_employees AS (
    SELECT * FROM writes
    WHERE action = 'add_employee' AND eid IS NOT NULL AND name IS NOT NULL AND salary > 0
      AND eid NOT IN (SELECT id FROM employees)
    QUALIFY seq = min(seq) OVER (PARTITION BY eid)
), staff AS (
    SELECT id FROM employees UNION SELECT eid FROM new_employees
), new_verifies AS (
    SELECT * FROM writes
    WHERE action = 'add_verification' AND verified IS NOT NULL AND eid IN (FROM staff)
      AND email IN (SELECT email FROM users UNION SELECT email FROM new_users)
      AND email NOT IN (SELECT email FROM verifies)
    QUALIFY seq = min(seq) OVER (PARTITION BY email)
), new_types AS (
    SELECT * FROM writes
    WHERE action = 'add_type' AND name IS NOT NULL AND eid IN (FROM staff)
      AND name NOT IN (SELECT name FROM project_types)
    QUALIFY seq = min(seq) OVER (PARTITION BY name)
), new_projects AS (
    SELECT * FROM writes
    WHERE action = 'add_project' AND pid IS NOT NULL AND name IS NOT NULL
      AND goal > 0 AND deadline >= created
      AND email IN (SELECT email FROM creators
                    UNION SELECT email FROM new_users WHERE kind <> 'BACKER')
      AND ptype IN (SELECT name FROM project_types UNION SELECT name FROM new_types)
      AND len(names) > 0 AND list_unique(list_filter(names, lambda n: n IS NOT NULL)) = len(names)
      AND len(list_filter(amounts[1:len(names)], lambda a: a > 0)) = len(names)
      AND pid NOT IN (SELECT id FROM projects UNION SELECT id FROM rewards)
    QUALIFY seq = min(seq) OVER (PARTITION BY pid)
), new_pledges AS (
    SELECT w.* FROM writes w
    JOIN (SELECT id, created, deadline FROM projects
          UNION ALL SELECT pid, created, deadline FROM new_projects) p
      ON p.id = w.pid AND w.backing BETWEEN p.created AND p.deadline
    JOIN (SELECT id, name, min_amt FROM rewards
          UNION ALL SELECT pid, unnest(names), unnest(amounts[1:len(names)]) FROM new_projects) r
      ON r.id = w.pid AND r.name = w.name AND w.amount >= r.min_amt
    ANTI JOIN backs b ON b.email = w.email AND b.id = w.pid
    WHERE w.action = 'add_pledge'
      AND w.email IN (SELECT email FROM backers
                      UNION SELECT email FROM new_users WHERE kind <> 'CREATOR')
    QUALIFY w.seq = min(w.seq) OVER (PARTITION BY w.email, w.pid)
), loaded AS (
    SELECT seq FROM new_users UNION ALL SELECT seq FROM new_employees
    UNION ALL SELECT seq FROM new_verifies UNION ALL SELECT seq FROM new_types
    UNION ALL SELECT seq FROM new_projects UNION ALL SELECT seq FROM new_pledges
)
SELECT stage.action, count(w.seq) AS offered, count(l.seq) AS accepted,
       count(w.seq) - count(l.seq) AS rejected
FROM (VALUES ('add_user'), ('add_employee'), ('add_verification'), ('add_type'), ('add_project'),
             ('add_pledge')) AS stage(action)
LEFT JOIN writes w ON w.action = stage.action
LEFT JOIN loaded l ON l.seq = w.seq
GROUP BY stage.action
