WITH counts(table_name, names, types, n_rows, filled, distincts) AS (
    SELECT 'employees', ['id', 'name', 'salary'], [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM employees
    UNION ALL
    SELECT 'project_types', ['name', 'id'], [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM project_types
    UNION ALL
    SELECT 'users', ['email', 'name', 'cc1', 'cc2'], [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM users
    UNION ALL
    SELECT 'verifies', ['email', 'id', 'verified'], [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM verifies
    UNION ALL
    SELECT 'backers', ['email', 'street', 'num', 'zip', 'country'],
           [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM backers
    UNION ALL
    SELECT 'creators', ['email', 'country'], [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM creators
    UNION ALL
    SELECT 'projects', ['id', 'email', 'ptype', 'created', 'name', 'deadline', 'goal'],
           [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM projects
    UNION ALL
    SELECT 'updates', ['posted', 'id', 'message'], [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM updates
    UNION ALL
    SELECT 'rewards', ['name', 'id', 'min_amt'], [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM rewards
    UNION ALL
    SELECT 'backs', ['email', 'name', 'id', 'backing', 'request', 'amount'],
           [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM backs
    UNION ALL
    SELECT 'refunds', ['email', 'pid', 'eid', 'decided', 'accepted'],
           [UNPACK(typeof(min(COLUMNS(*))))], count(*),
           [UNPACK(count(COLUMNS(*)))], [UNPACK(count(DISTINCT COLUMNS(*)))] FROM refunds
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
       replace(replace(lower(unnest(types)), 'varchar', 'string'), 'timestamp', 'timestamp_ntz')
           AS data_type,
       n_rows, n_rows - unnest(filled) AS n_nulls, unnest(distincts) AS n_distinct
FROM counts
