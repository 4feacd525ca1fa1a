SELECT d.run, d.order_id, e.enc_type, d.user_id, d.patient_id, d.encounter_id, d.order_ts,
       d.retract_ts, d.retract_period, d.reorder_id, re.enc_type AS reorder_enc_type, d.reorder_ts,
       d.reorder_period, d.user_role, class.code_name AS creator_class,
       template.user_name AS creator_template, p.provider_type AS creator_provider_type, d.service,
       d.session_key, d.order_kind, c.week_begin, c.week_begin_str, c.day_of_week,
       d.reorder_ts - INTERVAL 30 DAY AS window_start, d.reorder_ts + INTERVAL 12 HOUR AS window_stop,
       l.loc_name AS order_dept_name, l.loc_specialty AS order_dept_specialty,
       l.pos_type AS order_pos_type, rl.loc_name AS reorder_dept_name,
       rl.loc_specialty AS reorder_dept_specialty, rl.pos_type AS reorder_pos_type,
       if(rtrim(l.loc_name, ' ') = rtrim(rl.loc_name, ' '), 'Y', 'N') AS dept_match_yn
FROM run_details d
LEFT JOIN encounter_types e ON e.encounter_id = d.encounter_id
LEFT JOIN encounter_types re ON re.encounter_id = d.reorder_encounter_id
LEFT JOIN user_accounts creator ON creator.user_id = d.creator_id
LEFT JOIN providers p ON p.user_id = creator.user_id
LEFT JOIN code_names class ON class.code_set = 'user_class' AND class.code = creator.class_id
LEFT JOIN user_accounts template ON template.user_id = creator.template_id
LEFT JOIN calendar_days c ON c.calendar_date = d.order_ts::DATE
LEFT JOIN departments l ON l.dept_id = d.dept_id
LEFT JOIN departments rl ON rl.dept_id = d.reorder_dept_id
