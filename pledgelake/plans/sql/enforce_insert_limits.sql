WITH writes AS (
    SELECT DISTINCT * FROM row_inserts
), limits(field, most, targets) AS (VALUES
    ('email', 50, ['users', 'backers', 'creators', 'projects']),
    ('name', 50, ['users', 'projects']),
    ('name', 20, ['rewards']),
    ('ptype', 50, ['projects']),
    ('cc1', 19, ['users']),
    ('cc2', 19, ['users']),
    ('street', 20, ['backers']),
    ('country', 20, ['backers', 'creators']),
    ('num', 7, ['backers']),
    ('zip', 6, ['backers'])
), overlong AS (
    SELECT seq, field, replace(substr(text, most + 1), ' ', '') <> '' AS refused
    FROM (UNPIVOT writes ON email, name, ptype, cc1, cc2, street, country, num, zip
          INTO NAME field VALUE text)
    JOIN limits USING (field)
    WHERE list_contains(targets, target) AND length(text) > most
)
SELECT seq, target,
       CASE bool_or(refused) WHEN true THEN 'failed' WHEN false THEN 'rewritten'
            ELSE 'accepted' END AS outcome,
       coalesce(string_agg(field, ',' ORDER BY field) FILTER (refused), '') AS refused_fields,
       coalesce(string_agg(field, ',' ORDER BY field) FILTER (NOT refused), '') AS cut_fields
FROM writes LEFT JOIN overlong USING (seq)
GROUP BY seq, target
