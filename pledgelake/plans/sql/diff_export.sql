WITH stored AS (
    SELECT 'employees' AS table_name, id AS eid, name, salary FROM employees
    UNION ALL BY NAME SELECT 'project_types' AS table_name, name, id AS eid FROM project_types
    UNION ALL BY NAME SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'verifies' AS table_name, email, id AS eid, verified FROM verifies
    UNION ALL BY NAME SELECT 'backers' AS table_name, * FROM backers
    UNION ALL BY NAME SELECT 'creators' AS table_name, * FROM creators
    UNION ALL BY NAME SELECT 'projects' AS table_name, * RENAME (id AS pid) FROM projects
    UNION ALL BY NAME SELECT 'updates' AS table_name, * RENAME (id AS pid) FROM updates
    UNION ALL BY NAME SELECT 'rewards' AS table_name, * RENAME (id AS pid) FROM rewards
    UNION ALL BY NAME SELECT 'backs' AS table_name, * RENAME (id AS pid) FROM backs
    UNION ALL BY NAME SELECT 'refunds' AS table_name, * FROM refunds
), keyed AS (
    SELECT table_name, row_id,
        CASE table_name
            WHEN 'employees' THEN eid::VARCHAR
            WHEN 'projects' THEN pid::VARCHAR
            WHEN 'project_types' THEN name
            WHEN 'updates' THEN strftime(posted, '%Y-%m-%d %H:%M:%S.%f') || '|' || pid
            WHEN 'rewards' THEN name || '|' || pid
            WHEN 'backs' THEN email || '|' || pid
            WHEN 'refunds' THEN email || '|' || pid
            ELSE email END AS row_key,
        MAP {'id': eid::VARCHAR, 'eid': eid::VARCHAR, 'email': email, 'name': name, 'cc1': cc1,
             'cc2': cc2, 'street': street, 'num': num, 'zip': zip, 'country': country,
             'ptype': ptype, 'message': message, 'verified': verified::VARCHAR,
             'created': created::VARCHAR, 'deadline': deadline::VARCHAR,
             'backing': backing::VARCHAR, 'request': request::VARCHAR, 'decided': decided::VARCHAR,
             'accepted': accepted::VARCHAR, 'salary': salary::VARCHAR, 'goal': goal::VARCHAR,
             'min_amt': min_amt::VARCHAR, 'amount': amount::VARCHAR} AS fields
    FROM (FROM stored UNION ALL BY NAME FROM raw_export)
), compared(table_name, names) AS (VALUES
    ('employees', ['name', 'salary']),
    ('project_types', ['id']),
    ('users', ['cc1', 'cc2', 'name']),
    ('verifies', ['id', 'verified']),
    ('backers', ['country', 'num', 'street', 'zip']),
    ('creators', ['country']),
    ('projects', ['created', 'deadline', 'email', 'goal', 'name', 'ptype']),
    ('updates', ['message']),
    ('rewards', ['min_amt']),
    ('backs', ['amount', 'backing', 'name', 'request']),
    ('refunds', ['accepted', 'decided', 'eid'])
), sides AS (
    SELECT table_name, row_key, names, max(row_id) AS row_id,
           first(fields) FILTER (row_id IS NULL) AS earlier, arg_max(fields, row_id) AS later
    FROM keyed JOIN compared USING (table_name)
    WHERE row_key IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, row_key,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       if(change = 'update', array_to_string(
           [name FOR name IN names IF earlier[name] IS DISTINCT FROM later[name]], ','), '')
           AS changed_columns,
       row_id
FROM sides
WHERE change <> 'update' OR changed_columns <> ''
