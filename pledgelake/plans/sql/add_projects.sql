WITH writes AS (
    SELECT DISTINCT * FROM submissions WHERE action = 'add_project'
), tiers AS (
    SELECT seq, count(*) AS tiers, sum(amounts[place]) AS tier_total,
           count(DISTINCT names[place]) < count(*)
               OR count(*) FILTER (amounts[place] > 0) < count(*) AS bad
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM writes)
    GROUP BY seq
), batch AS (
    SELECT seq, pid, tiers, tier_total,
        CASE WHEN pid IS NULL OR email IS NULL OR ptype IS NULL OR created IS NULL
               OR name IS NULL OR deadline IS NULL OR goal IS NULL THEN 'not_null'
             WHEN deadline < created OR goal <= 0 THEN 'check' END AS before_key,
        CASE WHEN email NOT IN (SELECT email FROM creators)
               OR ptype NOT IN (SELECT name FROM project_types) THEN 'foreign_key'
             WHEN bad IS NULL THEN 'no_reward'
             WHEN bad THEN 'bad_reward' END AS after_key
    FROM writes LEFT JOIN tiers USING (seq)
), vetted AS (
    SELECT *, coalesce(
        before_key,
        CASE WHEN pid IN (SELECT id FROM projects) OR pid IN (SELECT id FROM rewards)
               OR seq > min(seq) FILTER (coalesce(before_key, after_key) IS NULL)
                        OVER (PARTITION BY pid) THEN 'primary_key' END,
        after_key, 'ok') AS reason
    FROM batch
)
SELECT seq, pid, if(reason = 'ok', 'accepted', 'failed') AS outcome, reason,
       if(reason = 'ok', tiers, 0)::INT AS tiers,
       if(reason = 'ok', tier_total, 0)::DECIMAL(28,2) AS tier_total
FROM vetted
