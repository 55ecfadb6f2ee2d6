WITH writes AS (
    SELECT DISTINCT * FROM submissions
), limits(field, most, actions) AS (VALUES
    ('email', 50, ['add_user', 'add_verification', 'add_project', 'add_pledge', 'decide_refund',
                   'edit_project']),
    ('name', 50, ['add_user', 'add_employee', 'add_type', 'add_project', 'edit_user',
                  'edit_project']),
    ('name', 20, ['add_pledge', 'edit_pledge']),
    ('names', 20, ['add_project']),
    ('ptype', 50, ['add_project', 'edit_project']),
    ('new_key', 50, ['rekey_user', 'rekey_type']),
    ('cc1', 19, ['add_user', 'edit_user']),
    ('cc2', 19, ['add_user', 'edit_user']),
    ('street', 20, ['add_user']),
    ('country', 20, ['add_user']),
    ('num', 7, ['add_user']),
    ('zip', 6, ['add_user'])
), texts AS (
    SELECT seq, action, kind, field, text
    FROM (UNPIVOT writes ON email, name, ptype, new_key, cc1, cc2, street, country, num, zip
          INTO NAME field VALUE text)
    UNION ALL SELECT seq, action, kind, 'names', unnest(names) FROM writes
), overlong AS (
    SELECT DISTINCT seq, field, replace(substr(text, most + 1), ' ', '') <> '' AS refused
    FROM texts JOIN limits USING (field)
    WHERE list_contains(actions, action) AND length(text) > most
      AND (field NOT IN ('street', 'num', 'zip', 'country') OR kind IN ('BACKER', 'BOTH')
           OR field = 'country' AND kind = 'CREATOR')
)
SELECT seq, action,
       CASE bool_or(refused) WHEN true THEN 'failed' WHEN false THEN 'rewritten'
            ELSE 'accepted' END AS outcome,
       coalesce(string_agg(field, ',' ORDER BY field) FILTER (refused), '') AS refused_fields,
       coalesce(string_agg(field, ',' ORDER BY field) FILTER (NOT refused), '') AS cut_fields
FROM writes LEFT JOIN overlong USING (seq)
GROUP BY seq, action
