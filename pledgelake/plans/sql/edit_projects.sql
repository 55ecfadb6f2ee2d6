WITH edits AS (
    SELECT DISTINCT pid AS id, email, ptype, created, name, deadline, goal, seq,
        coalesce(name IS NOT NULL AND deadline >= created AND goal > 0
                 AND email IN (SELECT email FROM creators)
                 AND ptype IN (SELECT name FROM project_types), false) AS is_valid
    FROM submissions WHERE action = 'edit_project' AND pid IN (SELECT id FROM projects)
), versions AS (
    SELECT *, NULL AS seq, true AS is_valid FROM projects UNION ALL BY NAME SELECT * FROM edits
)
SELECT id, email, ptype, created, name, deadline, goal, seq AS applied_seq,
       count(*) FILTER (NOT is_valid) OVER (PARTITION BY id) AS failed_edits
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_valid DESC, seq DESC NULLS LAST) = 1
