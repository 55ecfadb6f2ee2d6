WITH judged AS (
    SELECT *,
        CASE table_name
            WHEN 'employees' THEN eid::VARCHAR
            WHEN 'project_types' THEN name
            WHEN 'projects' THEN pid::VARCHAR
            WHEN 'updates' THEN posted || '|' || pid
            WHEN 'rewards' THEN name || '|' || pid
            WHEN 'backs' THEN email || '|' || pid
            WHEN 'refunds' THEN email || '|' || pid
            ELSE email END AS row_key,
        CASE table_name
            WHEN 'employees' THEN name || salary IS NULL
            WHEN 'project_types' THEN eid IS NULL
            WHEN 'users' THEN name || cc1 IS NULL
            WHEN 'verifies' THEN eid IS NULL OR verified IS NULL
            WHEN 'backers' THEN street || num || zip || country IS NULL
            WHEN 'creators' THEN country IS NULL
            WHEN 'projects' THEN email || ptype || created || name || deadline || goal IS NULL
            WHEN 'updates' THEN message IS NULL
            WHEN 'rewards' THEN min_amt IS NULL
            WHEN 'backs' THEN name || backing || amount IS NULL
            WHEN 'refunds' THEN eid IS NULL OR decided IS NULL OR accepted IS NULL END AS has_null,
        CASE table_name
            WHEN 'employees' THEN salary <= 0
            WHEN 'users' THEN cc1 = cc2
            WHEN 'projects' THEN goal <= 0 OR deadline < created
            WHEN 'rewards' THEN min_amt <= 0
            WHEN 'backs' THEN amount <= 0 END AS breaks_check,
        CASE WHEN has_null IS NULL THEN 'unknown_table'
             WHEN has_null OR row_key IS NULL THEN 'not_null'
             WHEN breaks_check THEN 'check' END AS fault
    FROM raw_export
), sound AS (
    SELECT * FROM judged WHERE fault IS NULL
), staff AS (
    FROM sound WHERE table_name = 'employees'
), accounts AS (
    FROM sound WHERE table_name = 'users'
), types AS (
    FROM sound WHERE table_name = 'project_types' AND eid IN (SELECT eid FROM staff)
), givers AS (
    FROM sound WHERE table_name = 'backers' AND email IN (SELECT email FROM accounts)
), makers AS (
    FROM sound WHERE table_name = 'creators' AND email IN (SELECT email FROM accounts)
), campaigns AS (
    FROM sound WHERE table_name = 'projects' AND email IN (SELECT email FROM makers)
                 AND ptype IN (SELECT name FROM types)
), tiers AS (
    FROM sound WHERE table_name = 'rewards' AND pid IN (SELECT pid FROM campaigns)
), pledges AS (
    FROM sound SEMI JOIN tiers USING (name, pid) SEMI JOIN givers USING (email)
    WHERE table_name = 'backs'
), linked AS (
    FROM staff UNION ALL FROM accounts UNION ALL FROM types UNION ALL FROM givers
    UNION ALL FROM makers UNION ALL FROM campaigns UNION ALL FROM tiers UNION ALL FROM pledges
    UNION ALL FROM sound SEMI JOIN campaigns USING (pid) WHERE table_name = 'updates'
    UNION ALL FROM sound SEMI JOIN accounts USING (email) SEMI JOIN staff USING (eid)
              WHERE table_name = 'verifies'
    UNION ALL FROM sound SEMI JOIN pledges USING (email, pid) SEMI JOIN staff USING (eid)
              WHERE table_name = 'refunds'
), holders AS (
    SELECT table_name, row_key, min(row_id) AS holder FROM linked GROUP BY ALL
)
SELECT row_id, table_name,
       coalesce(fault, if(holder < row_id, 'primary_key', 'foreign_key')) AS reason
FROM judged LEFT JOIN holders USING (table_name, row_key)
WHERE row_id IS DISTINCT FROM holder
