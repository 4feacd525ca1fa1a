-- Every order with its lookups and the result of each eligibility test.
SELECT o.*, c.retract_ts, CASE WHEN c.order_id IS NOT NULL THEN 4 END AS action_code,
       m.medication_id, m.dispensable_id, p.proc_id,
       coalesce(m.creator_id, p.creator_id) AS creator_id,
       coalesce(p.dept_id, m.dept_id) AS dept_id,
       s.code_name AS service, r.provider_type AS user_role,
       (o.order_ts >= DATE '2021-01-01' AND o.order_ts < DATE '2023-01-01') IS TRUE AS in_period,
       o.user_id IS NOT NULL AS has_user,
       (o.patient_id IN (SELECT patient_id FROM valid_patients)) IS TRUE AS has_valid_patient,
       (rtrim(o.order_mode, ' ') = 'Standard') IS TRUE AS is_standard,
       (rtrim(o.order_desc, ' ') <> 'NURSING COMMUNICATION') IS TRUE AS is_specific,
       (coalesce(m.creator_id, p.creator_id)
           NOT IN (SELECT user_id FROM user_accounts WHERE record_type = 6)) IS TRUE AS is_by_person
FROM logged_orders o
LEFT JOIN latest_cancellation c ON c.order_id = o.order_id
LEFT JOIN med_orders m ON m.order_id = o.order_id
LEFT JOIN proc_orders p ON p.order_id = o.order_id
LEFT JOIN encounters e ON e.encounter_id = o.encounter_id
LEFT JOIN code_names s ON s.code_set = 'service' AND s.code = e.service_code
LEFT JOIN providers r ON r.provider_id = o.provider_id
