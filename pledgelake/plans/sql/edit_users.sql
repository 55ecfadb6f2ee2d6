WITH winners AS (
    SELECT * FROM submissions
    WHERE action = 'edit_user' AND name IS NOT NULL AND cc1 IS NOT NULL AND cc1 IS DISTINCT FROM cc2
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq DESC) = 1
)
SELECT w.email, w.seq AS applied_seq, w.name, w.cc1, w.cc2, w.name <> u.name AS name_changed,
       w.cc1 <> u.cc1 OR w.cc2 IS DISTINCT FROM u.cc2 AS cards_changed
FROM winners w JOIN users u ON u.email = w.email
WHERE name_changed OR cards_changed
