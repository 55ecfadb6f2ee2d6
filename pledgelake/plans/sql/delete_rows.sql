WITH d AS (
    SELECT DISTINCT seq, target, email, name, pid, eid, posted
    FROM submissions WHERE action = 'delete'
), hits AS (
    SELECT seq FROM d JOIN users USING (email) WHERE target = 'users'
    UNION SELECT seq FROM d JOIN verifies USING (email) WHERE target = 'verifies'
    UNION SELECT seq FROM d JOIN backers USING (email) WHERE target = 'backers'
    UNION SELECT seq FROM d JOIN creators USING (email) WHERE target = 'creators'
    UNION SELECT seq FROM d JOIN employees ON id = eid WHERE target = 'employees'
    UNION SELECT seq FROM d JOIN project_types USING (name) WHERE target = 'project_types'
    UNION SELECT seq FROM d JOIN projects ON id = pid WHERE target = 'projects'
    UNION SELECT seq FROM d JOIN updates USING (posted) WHERE id = pid AND target = 'updates'
    UNION SELECT seq FROM d JOIN rewards USING (name) WHERE id = pid AND target = 'rewards'
    UNION SELECT seq FROM d JOIN backs USING (email) WHERE id = pid AND target = 'backs'
    UNION SELECT seq FROM d JOIN refunds USING (email, pid) WHERE target = 'refunds'
), children AS (
    SELECT seq FROM d JOIN verifies USING (email) WHERE target = 'users'
    UNION ALL SELECT seq FROM d JOIN backers USING (email) WHERE target = 'users'
    UNION ALL SELECT seq FROM d JOIN creators USING (email) WHERE target = 'users'
    UNION ALL SELECT seq FROM d JOIN verifies ON id = eid WHERE target = 'employees'
    UNION ALL SELECT seq FROM d JOIN project_types ON id = eid WHERE target = 'employees'
    UNION ALL SELECT seq FROM d JOIN refunds USING (eid) WHERE target = 'employees'
    UNION ALL SELECT seq FROM d JOIN backs USING (email) WHERE target = 'backers'
    UNION ALL SELECT seq FROM d JOIN projects USING (email) WHERE target = 'creators'
    UNION ALL SELECT seq FROM d JOIN projects ON ptype = d.name WHERE target = 'project_types'
    UNION ALL SELECT seq FROM d JOIN updates ON id = pid WHERE target = 'projects'
    UNION ALL SELECT seq FROM d JOIN rewards ON id = pid WHERE target = 'projects'
    UNION ALL SELECT seq FROM d JOIN backs USING (name) WHERE id = pid AND target = 'rewards'
    UNION ALL SELECT seq FROM d JOIN refunds USING (email, pid) WHERE target = 'backs'
)
SELECT d.seq, d.target,
       CASE WHEN h.seq IS NULL THEN 'skipped' WHEN count(c.seq) > 0 THEN 'failed'
            ELSE 'accepted' END AS outcome,
       count(c.seq) AS blockers
FROM d LEFT JOIN hits h ON h.seq = d.seq LEFT JOIN children c ON c.seq = h.seq
GROUP BY d.seq, d.target, h.seq
