SELECT run, order_id, user_id, order_ts, retract_ts, retract_period::INT AS retract_period,
       coalesce(med_taken.id, proc_taken.id) AS reorder_id,
       coalesce(med_taken.ts, proc_taken.ts) AS reorder_ts,
       date_diff('minute', retract_ts, reorder_ts)::INT AS reorder_period,
       user_role, service, session_key
FROM run_candidates
SEMI JOIN (SELECT * FROM run_corrections WHERE retract_period <= 10 AND gap <= 10) USING (run, order_id)
