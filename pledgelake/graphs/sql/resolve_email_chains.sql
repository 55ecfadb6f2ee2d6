WITH RECURSIVE moves AS (
    SELECT DISTINCT seq, email, new_key FROM submissions
    WHERE action = 'rekey_user' AND email IS NOT NULL AND new_key IS NOT NULL
), walk(email, address, hops, last_seq) AS (
    SELECT email, arg_min(new_key, seq), 1, min(seq) FROM moves SEMI JOIN users USING (email)
    GROUP BY email
    UNION ALL
    SELECT w.email, arg_min(m.new_key, m.seq), w.hops + 1, min(m.seq)
    FROM walk w JOIN moves m ON m.email = w.address AND m.seq > w.last_seq
    GROUP BY w.email, w.hops
)
SELECT email, arg_max(address, hops) AS final_email, max(hops) AS hops, max(last_seq) AS last_seq
FROM walk GROUP BY email
