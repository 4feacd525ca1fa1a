SELECT * EXCLUDE (this),
       lead(patient_id) OVER (PARTITION BY run, user_id ORDER BY order_ts, order_id) AS next_patient_id,
       if(action_code = 4 AND dispensable_id IS NOT NULL, lead(this) OVER medication, NULL) AS med_next,
       if(action_code = 4 AND proc_id IS NOT NULL, lead(this) OVER procedure, NULL) AS proc_next
FROM (SELECT *, {'id': order_id, 'ts': order_ts, 'patient': patient_id} AS this FROM run_orders)
WINDOW medication AS (PARTITION BY run, user_id, dispensable_id ORDER BY order_id),
       procedure AS (PARTITION BY run, user_id, proc_id ORDER BY order_id)
