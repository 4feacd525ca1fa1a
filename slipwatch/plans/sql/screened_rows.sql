SELECT *, count(*) OVER (PARTITION BY access_time, process_id, access_instant) > 1
          OR length(process_id) > 254 OR greatest(length(user_id), length(patient_id)) > 18 AS is_bad
FROM pulled_rows
