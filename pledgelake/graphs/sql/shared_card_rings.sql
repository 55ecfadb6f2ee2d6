WITH RECURSIVE cards AS (
    SELECT email, cc1 AS card FROM users WHERE cc1 <> ''
    UNION SELECT email, cc2 FROM users WHERE cc2 <> ''
), links AS (
    SELECT DISTINCT a.card, b.card AS other FROM cards a JOIN cards b USING (email)
), reach(card, other) AS (
    FROM links
    UNION SELECT r.card, l.other FROM reach r JOIN links l ON l.card = r.other
), members AS (
    SELECT email, card, min(other) AS root FROM cards JOIN reach USING (card) GROUP BY email, card
), rings AS (
    SELECT root, min(email) AS ring, count(DISTINCT email) AS accounts,
           count(DISTINCT card) AS cards
    FROM members GROUP BY root
)
SELECT DISTINCT email, ring, accounts, rings.cards
FROM members JOIN rings USING (root) WHERE accounts > 1
