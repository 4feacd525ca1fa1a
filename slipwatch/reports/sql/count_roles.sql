SELECT count(user_role) AS role_rows, count(DISTINCT rtrim(user_role, ' ')) AS distinct_roles
FROM detect_retract_reorder
