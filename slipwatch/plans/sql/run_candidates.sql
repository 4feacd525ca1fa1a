SELECT *, date_diff('minute', order_ts, retract_ts) AS retract_period,
       arg_max_null(med_next, order_id)
           OVER (PARTITION BY run, user_id, order_ts, dispensable_id) AS med_taken,
       arg_max_null(proc_next, order_id)
           OVER (PARTITION BY run, user_id, order_ts, proc_id) AS proc_taken
FROM run_successors
WHERE next_patient_id IS NOT NULL AND coalesce(med_next.id, proc_next.id) IS NOT NULL
