WITH batch AS (
    SELECT DISTINCT seq, email,
        CASE WHEN email IS NULL OR name IS NULL OR cc1 IS NULL THEN 'not_null'
             WHEN cc1 = cc2 THEN 'check' END AS before_key,
        CASE WHEN kind IS NULL OR kind NOT IN ('BACKER', 'CREATOR', 'BOTH') THEN 'no_role'
             WHEN country IS NULL THEN 'no_address'
             WHEN kind <> 'CREATOR' AND (street IS NULL OR num IS NULL OR zip IS NULL)
                 THEN 'no_address' END AS after_key,
        kind
    FROM submissions WHERE action = 'add_user'
), vetted AS (
    SELECT *, coalesce(
        before_key,
        CASE WHEN email IN (SELECT email FROM users)
               OR email IN (SELECT email FROM backers)
               OR email IN (SELECT email FROM creators)
               OR seq > min(seq) FILTER (coalesce(before_key, after_key) IS NULL)
                        OVER (PARTITION BY email) THEN 'primary_key' END,
        after_key, 'ok') AS reason
    FROM batch
)
SELECT seq, email, if(reason = 'ok', 'accepted', 'failed') AS outcome, reason,
       reason = 'ok' AND kind <> 'CREATOR' AS is_backer,
       reason = 'ok' AND kind <> 'BACKER' AS is_creator
FROM vetted
