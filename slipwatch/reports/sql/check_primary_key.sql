SELECT access_time, process_id, access_instant, count(*) AS row_count,
       count(DISTINCT a) AS distinct_rows,
       count(DISTINCT (metric_id, user_id, patient_id, encounter_id, action_code)) AS kept_versions,
       kept_versions > 1 AS is_conflict
FROM access_log a GROUP BY access_time, process_id, access_instant HAVING row_count > 1
