SELECT order_id, order_ts, retract_ts, action_code, patient_id, user_id, dispensable_id, proc_id,
       service, user_role, session_key
FROM admissible_orders WHERE in_period
