WITH writes AS (
    SELECT DISTINCT * FROM submissions
), pool(table_name, row_key, seq) AS (
    SELECT 'users', email, seq FROM writes WHERE action = 'add_user'
    UNION ALL SELECT 'backers', email, seq FROM writes
              WHERE action = 'add_user' AND kind IN ('BACKER', 'BOTH')
    UNION ALL SELECT 'creators', email, seq FROM writes
              WHERE action = 'add_user' AND kind IN ('CREATOR', 'BOTH')
    UNION ALL SELECT 'employees', eid::VARCHAR, seq FROM writes WHERE action = 'add_employee'
    UNION ALL SELECT 'verifies', email, seq FROM writes WHERE action = 'add_verification'
    UNION ALL SELECT 'project_types', name, seq FROM writes WHERE action = 'add_type'
    UNION ALL SELECT 'projects', pid::VARCHAR, seq FROM writes WHERE action = 'add_project'
    UNION ALL SELECT 'rewards', unnest(names) || '|' || pid, seq FROM writes
              WHERE action = 'add_project'
    UNION ALL SELECT 'updates', strftime(posted, '%Y-%m-%d %H:%M:%S.%f') || '|' || pid, seq
              FROM writes WHERE action = 'add_update'
    UNION ALL SELECT 'backs', email || '|' || pid, seq FROM writes WHERE action = 'add_pledge'
    UNION ALL SELECT 'refunds', email || '|' || pid, seq FROM writes WHERE action = 'decide_refund'
    UNION ALL SELECT 'users', email, NULL FROM users
    UNION ALL SELECT 'backers', email, NULL FROM backers
    UNION ALL SELECT 'creators', email, NULL FROM creators
    UNION ALL SELECT 'employees', id::VARCHAR, NULL FROM employees
    UNION ALL SELECT 'verifies', email, NULL FROM verifies
    UNION ALL SELECT 'project_types', name, NULL FROM project_types
    UNION ALL SELECT 'projects', id::VARCHAR, NULL FROM projects
    UNION ALL SELECT 'rewards', name || '|' || id, NULL FROM rewards
    UNION ALL SELECT 'updates', strftime(posted, '%Y-%m-%d %H:%M:%S.%f') || '|' || id, NULL
              FROM updates
    UNION ALL SELECT 'backs', email || '|' || id, NULL FROM backs
    UNION ALL SELECT 'refunds', email || '|' || pid, NULL FROM refunds
)
SELECT table_name, row_key, bool_or(seq IS NULL) AS stored, count(seq) AS offers,
       min(seq) AS first_seq
FROM pool WHERE row_key IS NOT NULL
GROUP BY table_name, row_key HAVING count(*) > 1
