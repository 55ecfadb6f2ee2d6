WITH texts(table_name, row_key, column_name, value, max_chars) AS (
    SELECT 'employees', id::VARCHAR, 'name', name, 50 FROM employees
    UNION ALL SELECT 'project_types', name, 'name', name, 50 FROM project_types
    UNION ALL SELECT 'users', email, unnest(['email', 'name', 'cc1', 'cc2']),
                     unnest([email, name, cc1, cc2]), unnest([50, 50, 19, 19]) FROM users
    UNION ALL SELECT 'verifies', email, 'email', email, 50 FROM verifies
    UNION ALL SELECT 'backers', email, unnest(['email', 'street', 'num', 'zip', 'country']),
                     unnest([email, street, num, zip, country]), unnest([50, 20, 7, 6, 20])
              FROM backers
    UNION ALL SELECT 'creators', email, unnest(['email', 'country']), unnest([email, country]),
                     unnest([50, 20]) FROM creators
    UNION ALL SELECT 'projects', id::VARCHAR, unnest(['email', 'ptype', 'name']),
                     unnest([email, ptype, name]), 50 FROM projects
    UNION ALL SELECT 'rewards', name || '|' || id, 'name', name, 20 FROM rewards
    UNION ALL SELECT 'backs', email || '|' || id, unnest(['email', 'name']), unnest([email, name]),
                     unnest([50, 20]) FROM backs
    UNION ALL SELECT 'refunds', email || '|' || pid, 'email', email, 50 FROM refunds
)
SELECT table_name, row_key, column_name, length(rtrim(value, ' '))::INT AS chars, max_chars
FROM texts WHERE chars > max_chars
