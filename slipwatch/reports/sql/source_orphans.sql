WITH checks(table_name, column_name, target) AS (VALUES
    ('order_log', 'patient_id', 'patient'), ('order_log', 'user_id', 'user'),
    ('order_log', 'provider_id', 'provider'), ('order_log', 'encounter_id', 'encounter'),
    ('order_edits', 'order_id', 'order'),
    ('med_orders', 'order_id', 'order'), ('med_orders', 'encounter_id', 'encounter'),
    ('med_orders', 'dept_id', 'department'), ('med_orders', 'creator_id', 'user'),
    ('proc_orders', 'order_id', 'order'), ('proc_orders', 'encounter_id', 'encounter'),
    ('proc_orders', 'dept_id', 'department'), ('proc_orders', 'creator_id', 'user'),
    ('access_log', 'user_id', 'user'), ('access_log', 'patient_id', 'patient'),
    ('user_accounts', 'template_id', 'user')
), records AS (
    SELECT 'order_log' AS table_name, COLUMNS('_id$')::VARCHAR FROM order_log
    UNION ALL BY NAME SELECT 'order_edits' AS table_name, COLUMNS('_id$')::VARCHAR FROM order_edits
    UNION ALL BY NAME SELECT 'med_orders' AS table_name, COLUMNS('_id$')::VARCHAR FROM med_orders
    UNION ALL BY NAME SELECT 'proc_orders' AS table_name, COLUMNS('_id$')::VARCHAR FROM proc_orders
    UNION ALL BY NAME SELECT 'access_log' AS table_name, COLUMNS('_id$')::VARCHAR FROM access_log
    UNION ALL BY NAME SELECT 'user_accounts' AS table_name, COLUMNS('_id$')::VARCHAR FROM user_accounts
), cells AS (
    SELECT *, true AS present
    FROM records UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS('_id$')))
), targets(target, known_id) AS (
    SELECT 'order', order_id::VARCHAR FROM order_log
    UNION SELECT 'patient', patient_id FROM valid_patients
    UNION SELECT 'provider', provider_id FROM providers
    UNION SELECT 'encounter', encounter_id::VARCHAR FROM encounters
    UNION SELECT 'department', dept_id::VARCHAR FROM departments
    UNION SELECT 'user', user_id FROM user_accounts
)
SELECT table_name, column_name, count(present) AS row_count,
       count(present) FILTER (id IS NULL) AS null_rows,
       count(id) FILTER (known_id IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (known_id IS NULL) AS orphan_values
FROM checks
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN targets ON targets.target = checks.target AND known_id = id
GROUP BY ALL
