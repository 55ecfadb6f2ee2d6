WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
), words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           count(*) AS n
    FROM runs WHERE length(run) >= 7 GROUP BY word HAVING n >= 2
), shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS near
    FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), best AS (
    SELECT pairs.word, count(*) AS n_near, max(n) AS most, first(near ORDER BY n DESC, near) AS near
    FROM pairs JOIN words ON words.word = near GROUP BY pairs.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(most >= 10 * n, near, NULL) AS form, if(most >= 10 * n, most, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), walks AS (
    SELECT word, word AS root, form AS next FROM formed
    UNION ALL
    SELECT walks.word, next, form FROM walks JOIN formed ON formed.word = next
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN walks USING (word) WHERE next IS NULL
