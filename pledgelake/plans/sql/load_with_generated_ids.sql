WITH writes AS (
    SELECT DISTINCT *, if(action = 'add_project', 'projects', 'employees') AS table_name,
           if(action = 'add_project', pid, eid) AS brought
    FROM submissions WHERE action IN ('add_employee', 'add_project')
), stored AS (
    SELECT 'employees' AS table_name, id FROM employees UNION ALL SELECT 'projects', id FROM projects
), bases AS (
    SELECT table_name, greatest(max(id), 0) AS base
    FROM (FROM stored UNION ALL SELECT table_name, brought FROM writes) GROUP BY table_name
), tiers AS (
    SELECT seq, count(*) AS tiers,
           count(DISTINCT names[place]) < count(*)
               OR count(*) FILTER (amounts[place] > 0) < count(*) AS bad
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM writes WHERE action = 'add_project')
    GROUP BY seq
), batch AS (
    SELECT seq, table_name, tiers, brought IS NULL AS generated,
        coalesce(brought,
                 base + row_number() OVER (PARTITION BY table_name, brought ORDER BY seq)) AS id,
        CASE WHEN name IS NULL THEN 'not_null'
             WHEN table_name = 'employees' THEN
                 CASE WHEN salary IS NULL THEN 'not_null' WHEN salary <= 0 THEN 'check' END
             WHEN email IS NULL OR ptype IS NULL OR created IS NULL OR deadline IS NULL
               OR goal IS NULL THEN 'not_null'
             WHEN deadline < created OR goal <= 0 THEN 'check' END AS before_key,
        CASE WHEN table_name = 'employees' THEN NULL
             WHEN email NOT IN (SELECT email FROM creators)
               OR ptype NOT IN (SELECT name FROM project_types) THEN 'foreign_key'
             WHEN bad IS NULL THEN 'no_reward'
             WHEN bad THEN 'bad_reward' END AS after_key
    FROM writes JOIN bases USING (table_name) LEFT JOIN tiers USING (seq)
), in_use AS (
    SELECT *, true AS taken FROM (FROM stored UNION SELECT 'projects', id FROM rewards)
), vetted AS (
    SELECT *, coalesce(
        before_key,
        CASE WHEN taken OR seq > min(seq) FILTER (coalesce(before_key, after_key) IS NULL)
                                 OVER (PARTITION BY table_name, id) THEN 'primary_key' END,
        after_key, 'ok') AS reason
    FROM batch LEFT JOIN in_use USING (table_name, id)
)
SELECT seq, table_name, id, generated, if(reason = 'ok', 'accepted', 'failed') AS outcome, reason,
       if(reason = 'ok', coalesce(tiers, 0), 0)::INT AS tiers
FROM vetted
