-- One row per candidate and lane that meets the rule, whatever the two time limits are.
SELECT run, order_id, user_id, lane, taken.id AS taken_id, retract_period,
       date_diff('minute', retract_ts, taken.ts) AS gap
FROM (SELECT *, unnest(['medication', 'procedure']) AS lane, unnest([med_taken, proc_taken]) AS taken
      FROM run_candidates)
WHERE taken.patient = next_patient_id AND taken.patient <> patient_id
  AND taken.ts <> order_ts AND taken.ts > retract_ts
