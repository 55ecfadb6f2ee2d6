SELECT seq, action, 'salary' AS check_name FROM submissions
WHERE action = 'add_employee' AND salary <= 0
UNION SELECT seq, action, 'cards' FROM submissions
WHERE action IN ('add_user', 'edit_user') AND cc1 = cc2
UNION SELECT seq, action, 'deadline' FROM submissions
WHERE action IN ('add_project', 'edit_project') AND deadline < created
UNION SELECT seq, action, 'goal' FROM submissions
WHERE action IN ('add_project', 'edit_project') AND goal <= 0
UNION SELECT seq, action, 'min_amt' FROM submissions
WHERE action = 'add_project' AND list_min(amounts[1:len(names)]) <= 0
UNION SELECT seq, action, 'amount' FROM submissions
WHERE action IN ('add_pledge', 'edit_pledge') AND amount <= 0
