WITH batch AS (
    SELECT seq, 'employees' AS table_name, eid AS id FROM submissions WHERE action = 'add_employee'
    UNION SELECT seq, 'projects', pid FROM submissions WHERE action = 'add_project'
), bases AS (
    SELECT table_name, greatest(max(id), 0) AS base
    FROM (SELECT table_name, id FROM batch
          UNION ALL SELECT 'employees', id FROM employees
          UNION ALL SELECT 'projects', id FROM projects)
    GROUP BY table_name
)
SELECT seq, table_name,
       coalesce(id, base + row_number() OVER (PARTITION BY table_name, id ORDER BY seq)) AS id,
       batch.id IS NULL AS assigned
FROM batch JOIN bases USING (table_name)
