SELECT e.id,
    (SELECT count(*) FROM verifies v WHERE v.id = e.id) AS verifications,
    (SELECT count(*) FROM project_types t WHERE t.id = e.id) AS types,
    (SELECT count(*) FROM project_types t JOIN projects p ON p.ptype = t.name WHERE t.id = e.id)
        AS projects,
    (SELECT count(*) FROM refunds r WHERE r.eid = e.id) AS decisions,
    (SELECT count(*) FROM refunds r WHERE r.eid = e.id AND r.accepted) AS approvals,
    (SELECT median(r.decided - b.request)
     FROM refunds r JOIN backs b ON b.email = r.email AND b.id = r.pid
     WHERE r.eid = e.id)::DOUBLE AS median_wait
FROM employees e
