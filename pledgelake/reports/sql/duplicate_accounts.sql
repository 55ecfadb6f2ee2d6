WITH accounts AS (
    SELECT email, verified, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz') AS canonical
    FROM users LEFT JOIN verifies USING (email)
), members AS (
    SELECT email, canonical,
           first_value(email) OVER (PARTITION BY canonical ORDER BY verified NULLS LAST, email)
               AS survivor,
           count(*) OVER (PARTITION BY canonical) AS group_size
    FROM accounts QUALIFY group_size > 1
), pledges AS (
    SELECT email, count(*) OVER (PARTITION BY canonical, id) > 1 AS clash
    FROM members JOIN backs USING (email)
)
SELECT email, canonical, survivor, group_size AS accounts, count(clash) AS pledges,
       count(*) FILTER (clash) AS clashes
FROM members LEFT JOIN pledges USING (email)
GROUP BY email, canonical, survivor, group_size
