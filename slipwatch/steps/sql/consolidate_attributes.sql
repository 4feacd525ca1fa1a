SELECT order_id, coalesce(procedure_enc_type_code, medication_enc_type_code) AS enc_type_code,
       coalesce(procedure_enc_type, medication_enc_type) AS enc_type,
       coalesce(procedure_order_name, medication_order_name) AS order_name,
       coalesce(procedure_dept_name, medication_dept_name) AS dept_name
FROM join_review_lookups
