-- The rows that the intervals call for, in the extract's columns.
SELECT DISTINCT access_instant, process_id, access_time, metric_id, a.user_id, patient_id, encounter_id,
       action_code
FROM access_log a
JOIN merge_intervals i ON i.user_id = a.user_id AND access_time BETWEEN start_ts AND stop_ts
