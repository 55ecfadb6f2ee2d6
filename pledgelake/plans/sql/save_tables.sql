SELECT 'employees' AS table_name, count(*) AS n_rows, sum(salary)::DECIMAL(28,2) AS money_total,
       NULL::DATE AS first_day, NULL::DATE AS last_day
FROM employees
UNION ALL SELECT 'project_types', count(*), NULL, NULL, NULL FROM project_types
UNION ALL SELECT 'users', count(*), NULL, NULL, NULL FROM users
UNION ALL SELECT 'verifies', count(*), NULL, min(verified), max(verified) FROM verifies
UNION ALL SELECT 'backers', count(*), NULL, NULL, NULL FROM backers
UNION ALL SELECT 'creators', count(*), NULL, NULL, NULL FROM creators
UNION ALL SELECT 'projects', count(*), sum(goal)::DECIMAL(28,2), min(created), max(created)
          FROM projects
UNION ALL SELECT 'updates', count(*), NULL, min(posted)::DATE, max(posted)::DATE FROM updates
UNION ALL SELECT 'rewards', count(*), sum(min_amt)::DECIMAL(28,2), NULL, NULL FROM rewards
UNION ALL SELECT 'backs', count(*), sum(amount)::DECIMAL(28,2), min(backing), max(backing)
          FROM backs
UNION ALL SELECT 'refunds', count(*), NULL, min(decided), max(decided) FROM refunds
