SELECT user_id, date_trunc('hour', access_time) AS hour_start, count(*) AS access_rows,
       count(DISTINCT patient_id) AS patient_count
FROM distinct_access WHERE user_id IS NOT NULL GROUP BY ALL
