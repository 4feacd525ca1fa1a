SELECT e.order_id,
       pe.enc_type_code AS procedure_enc_type_code, pe.enc_type AS procedure_enc_type,
       pn.code_name AS procedure_order_name, pd.dept_name AS procedure_dept_name,
       me.enc_type_code AS medication_enc_type_code, me.enc_type AS medication_enc_type,
       mn.code_name AS medication_order_name, md.dept_name AS medication_dept_name
FROM detect_retract_reorder e
LEFT JOIN proc_orders p ON p.order_id = e.order_id
LEFT JOIN encounter_types pe ON pe.encounter_id = p.encounter_id
LEFT JOIN code_names pn ON pn.code_set = 'procedure' AND pn.code = p.proc_id
LEFT JOIN departments pd ON pd.dept_id = p.dept_id
LEFT JOIN med_orders m ON m.order_id = e.order_id
LEFT JOIN encounter_types me ON me.encounter_id = m.encounter_id
LEFT JOIN code_names mn ON mn.code_set = 'medication' AND mn.code = m.medication_id
LEFT JOIN departments md ON md.dept_id = m.dept_id
