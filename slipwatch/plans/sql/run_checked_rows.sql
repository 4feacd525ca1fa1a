SELECT *, greatest(
           0, length(week_begin_str) - 10, length(order_kind) - 16, length(dept_match_yn) - 1,
           greatest(length(user_id), length(patient_id), length(day_of_week)) - 18,
           greatest(length(user_role), length(creator_provider_type)) - 66,
           length(creator_class) - 80, length(creator_template) - 160,
           greatest(length(enc_type), length(reorder_enc_type), length(service), length(session_key),
                    length(order_dept_name), length(order_dept_specialty), length(order_pos_type),
                    length(reorder_dept_name), length(reorder_dept_specialty),
                    length(reorder_pos_type)) - 254) = 0 AS fits
FROM run_event_rows
