WITH fields AS (
    SELECT seq, action, unnest(CASE action
        WHEN 'add_user' THEN [
            if(email IS NULL, 'email', NULL), if(name IS NULL, 'name', NULL),
            if(cc1 IS NULL, 'cc1', NULL),
            if(country IS NULL AND kind IN ('BACKER', 'CREATOR', 'BOTH'), 'country', NULL),
            if(street IS NULL AND kind IN ('BACKER', 'BOTH'), 'street', NULL),
            if(num IS NULL AND kind IN ('BACKER', 'BOTH'), 'num', NULL),
            if(zip IS NULL AND kind IN ('BACKER', 'BOTH'), 'zip', NULL)]
        WHEN 'add_employee' THEN [
            if(eid IS NULL, 'eid', NULL), if(name IS NULL, 'name', NULL),
            if(salary IS NULL, 'salary', NULL)]
        WHEN 'add_verification' THEN [
            if(email IS NULL, 'email', NULL), if(eid IS NULL, 'eid', NULL),
            if(verified IS NULL, 'verified', NULL)]
        WHEN 'add_type' THEN [if(name IS NULL, 'name', NULL), if(eid IS NULL, 'eid', NULL)]
        WHEN 'add_project' THEN [
            if(pid IS NULL, 'pid', NULL), if(email IS NULL, 'email', NULL),
            if(ptype IS NULL, 'ptype', NULL), if(created IS NULL, 'created', NULL),
            if(name IS NULL, 'name', NULL), if(deadline IS NULL, 'deadline', NULL),
            if(goal IS NULL, 'goal', NULL), if(list_count(names) < len(names), 'names', NULL),
            if(coalesce(list_count(amounts[1:len(names)]), 0) < len(names), 'amounts', NULL)]
        WHEN 'add_update' THEN [
            if(posted IS NULL, 'posted', NULL), if(pid IS NULL, 'pid', NULL),
            if(message IS NULL, 'message', NULL)]
        WHEN 'add_pledge' THEN [
            if(email IS NULL, 'email', NULL), if(name IS NULL, 'name', NULL),
            if(pid IS NULL, 'pid', NULL), if(backing IS NULL, 'backing', NULL),
            if(amount IS NULL, 'amount', NULL)]
        WHEN 'decide_refund' THEN [
            if(email IS NULL, 'email', NULL), if(pid IS NULL, 'pid', NULL),
            if(eid IS NULL, 'eid', NULL), if(decided IS NULL, 'decided', NULL),
            if(accepted IS NULL, 'accepted', NULL)]
        END) AS column_name
    FROM submissions
)
SELECT DISTINCT * FROM fields WHERE column_name IS NOT NULL
