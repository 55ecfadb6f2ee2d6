WITH judged AS (
    SELECT DISTINCT *,
        CASE target WHEN 'projects' THEN pid::VARCHAR WHEN 'rewards' THEN name || '|' || pid
                    ELSE email END AS row_key,
        CASE target
            WHEN 'users' THEN name || cc1 IS NULL
            WHEN 'backers' THEN street || num || zip || country IS NULL
            WHEN 'creators' THEN country IS NULL
            WHEN 'projects' THEN email || ptype || created || name || deadline || goal IS NULL
            WHEN 'rewards' THEN min_amt IS NULL END AS has_null,
        CASE WHEN has_null IS NULL THEN 'unknown_target'
             WHEN has_null OR row_key IS NULL THEN 'not_null'
             WHEN target = 'users' AND cc1 = cc2 OR target = 'rewards' AND min_amt <= 0
               OR target = 'projects' AND (goal <= 0 OR deadline < created) THEN 'check'
        END AS fault
    FROM row_inserts
), stored AS (
    SELECT 'users' AS target, email AS row_key FROM users
    UNION ALL SELECT 'backers', email FROM backers
    UNION ALL SELECT 'creators', email FROM creators
    UNION ALL SELECT 'projects', id::VARCHAR FROM projects
    UNION ALL SELECT 'rewards', name || '|' || id FROM rewards
), free AS (
    FROM judged ANTI JOIN stored USING (target, row_key) WHERE fault IS NULL
), new_users AS (
    FROM free WHERE target = 'users'
      AND email IN (SELECT email FROM backers UNION SELECT email FROM creators)
), new_roles AS (
    FROM free WHERE target IN ('backers', 'creators')
      AND (email IN (SELECT email FROM users)
           OR EXISTS (FROM new_users n WHERE n.email = free.email AND n.seq < free.seq))
), new_projects AS (
    FROM free WHERE target = 'projects' AND ptype IN (SELECT name FROM project_types)
      AND (email IN (SELECT email FROM creators)
           OR EXISTS (FROM new_roles n
                      WHERE n.target = 'creators' AND n.email = free.email AND n.seq < free.seq))
), launched AS (
    FROM new_projects WHERE pid IN (SELECT id FROM rewards)
), new_rewards AS (
    FROM free WHERE target = 'rewards'
      AND (pid IN (SELECT id FROM projects)
           OR EXISTS (FROM launched n WHERE n.pid = free.pid AND n.seq < free.seq))
), holders AS (
    SELECT target, row_key, min(seq) AS holder
    FROM (FROM new_users UNION ALL FROM new_roles
          UNION ALL FROM launched UNION ALL FROM new_rewards)
    GROUP BY ALL
), vetted AS (
    SELECT seq, target,
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN holder = seq THEN 'ok'
             WHEN holder < seq OR seq NOT IN (SELECT seq FROM free) THEN 'primary_key'
             WHEN target = 'users' THEN 'no_role'
             WHEN seq IN (SELECT seq FROM new_projects) THEN 'no_reward'
             ELSE 'foreign_key' END AS reason
    FROM judged LEFT JOIN holders USING (target, row_key)
)
SELECT seq, target,
       CASE reason WHEN 'ok' THEN 'accepted' WHEN 'unknown_target' THEN 'skipped'
                   ELSE 'failed' END AS outcome,
       reason
FROM vetted
