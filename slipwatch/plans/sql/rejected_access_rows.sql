SELECT *, concat_ws(
           ',',
           if(count(*) OVER (PARTITION BY access_time, process_id, access_instant) > 1, 'key_conflict', NULL),
           if(length(process_id) > 254, 'process_id_too_long', NULL),
           if(length(user_id) > 18, 'user_id_too_long', NULL),
           if(length(patient_id) > 18, 'patient_id_too_long', NULL)) AS reason
FROM pulled_rows QUALIFY reason <> ''
