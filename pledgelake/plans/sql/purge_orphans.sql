WITH t AS (
    SELECT name, id IN (SELECT id FROM employees) AS linked FROM project_types
), v AS (
    SELECT email IN (SELECT email FROM users) AND id IN (SELECT id FROM employees) AS linked
    FROM verifies
), b AS (
    SELECT email, email IN (SELECT email FROM users) AS linked FROM backers
), c AS (
    SELECT email, email IN (SELECT email FROM users) AS linked FROM creators
), p AS (
    SELECT id, c.email IS NOT NULL AND t.name IS NOT NULL AS linked,
           coalesce(c.linked AND t.linked, false) AS stays
    FROM projects LEFT JOIN c ON c.email = projects.email LEFT JOIN t ON t.name = ptype
), u AS (
    SELECT p.id IS NOT NULL AS linked, coalesce(p.stays, false) AS stays
    FROM updates LEFT JOIN p ON p.id = updates.id
), r AS (
    SELECT name, rewards.id, p.id IS NOT NULL AS linked, coalesce(p.stays, false) AS stays
    FROM rewards LEFT JOIN p ON p.id = rewards.id
), k AS (
    SELECT backs.email, backs.id, b.email IS NOT NULL AND r.id IS NOT NULL AS linked,
           coalesce(b.linked AND r.stays, false) AS stays
    FROM backs
    LEFT JOIN b ON b.email = backs.email
    LEFT JOIN r ON r.name = backs.name AND r.id = backs.id
), f AS (
    SELECT k.id IS NOT NULL AND e.id IS NOT NULL AS linked,
           coalesce(k.stays, false) AND e.id IS NOT NULL AS stays
    FROM refunds
    LEFT JOIN k ON k.email = refunds.email AND k.id = refunds.pid
    LEFT JOIN employees e ON e.id = refunds.eid
), marked AS (
    SELECT 'employees' AS table_name, true AS linked, true AS stays FROM employees
    UNION ALL SELECT 'users', true, true FROM users
    UNION ALL SELECT 'project_types', linked, linked FROM t
    UNION ALL SELECT 'verifies', linked, linked FROM v
    UNION ALL SELECT 'backers', linked, linked FROM b
    UNION ALL SELECT 'creators', linked, linked FROM c
    UNION ALL SELECT 'projects', linked, stays FROM p
    UNION ALL SELECT 'updates', linked, stays FROM u
    UNION ALL SELECT 'rewards', linked, stays FROM r
    UNION ALL SELECT 'backs', linked, stays FROM k
    UNION ALL SELECT 'refunds', linked, stays FROM f
)
SELECT table_name, count(linked) AS n_rows, count(*) FILTER (NOT linked) AS direct,
       count(*) FILTER (linked AND NOT stays) AS indirect, count(*) FILTER (stays) AS kept
FROM unnest(['employees', 'project_types', 'users', 'verifies', 'backers', 'creators', 'projects',
             'updates', 'rewards', 'backs', 'refunds']) AS listed(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
