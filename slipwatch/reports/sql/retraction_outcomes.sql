SELECT order_id, user_id, successor.id AS successor_id,
       CASE WHEN order_id IN (SELECT order_id FROM detect_retract_reorder) THEN 'event'
            WHEN successor.id IS NULL THEN 'no_successor'
            WHEN successor.patient = patient_id THEN 'same_patient'
            WHEN successor.ts <= retract_ts THEN 'not_after_cancel'
            WHEN date_diff('minute', retract_ts, successor.ts) > 10 THEN 'too_late'
            ELSE 'sequence' END AS outcome
FROM (SELECT *, coalesce(med_next, proc_next) AS successor FROM run_successors)
WHERE run = 'whole' AND date_diff('minute', order_ts, retract_ts) <= 10
