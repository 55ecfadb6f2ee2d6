SELECT 'verifies' AS table_name, email AS row_key, 'users' AS parent
FROM verifies ANTI JOIN users USING (email)
UNION ALL SELECT 'backers', email, 'users' FROM backers ANTI JOIN users USING (email)
UNION ALL SELECT 'creators', email, 'users' FROM creators ANTI JOIN users USING (email)
UNION ALL SELECT 'verifies', email, 'employees' FROM verifies ANTI JOIN employees USING (id)
UNION ALL SELECT 'project_types', name, 'employees'
          FROM project_types ANTI JOIN employees USING (id)
UNION ALL SELECT 'refunds', email || '|' || pid, 'employees'
          FROM refunds ANTI JOIN employees ON id = eid
UNION ALL SELECT 'projects', id::VARCHAR, 'creators' FROM projects ANTI JOIN creators USING (email)
UNION ALL SELECT 'projects', p.id::VARCHAR, 'project_types'
          FROM projects p ANTI JOIN project_types t ON t.name = p.ptype
UNION ALL SELECT 'updates', strftime(posted, '%Y-%m-%d %H:%M:%S.%f') || '|' || id, 'projects'
          FROM updates ANTI JOIN projects USING (id)
UNION ALL SELECT 'rewards', name || '|' || id, 'projects' FROM rewards ANTI JOIN projects USING (id)
UNION ALL SELECT 'backs', email || '|' || id, 'backers' FROM backs ANTI JOIN backers USING (email)
UNION ALL SELECT 'backs', email || '|' || id, 'rewards'
          FROM backs ANTI JOIN rewards USING (name, id)
UNION ALL SELECT 'refunds', r.email || '|' || r.pid, 'backs'
          FROM refunds r ANTI JOIN backs b ON b.email = r.email AND b.id = r.pid
