WITH records AS (
    SELECT 'Procedure Order' AS order_kind, * FROM proc_orders
    UNION ALL BY NAME
    SELECT 'Medication Order' AS order_kind, * FROM med_orders
)
SELECT m.*, o.patient_id, o.encounter_id, o.order_kind, o.dept_id, o.creator_id, o.biller_id,
       o.authorizer_id, d.dept_name, d.icu_yn, d.specialty,
       r.dept_id AS reorder_dept_id, r.encounter_id AS reorder_encounter_id
FROM run_matches m
JOIN records o ON o.order_id = m.order_id
JOIN records r ON r.order_id = m.reorder_id AND r.order_kind = o.order_kind
JOIN departments d ON d.dept_id = o.dept_id AND d.has_flags
