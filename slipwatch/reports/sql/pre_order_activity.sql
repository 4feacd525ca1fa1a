SELECT order_id, is_event, count(access_time) AS access_rows,
       count(*) FILTER (a.patient_id = o.patient_id) AS own_patient_rows,
       count(DISTINCT a.patient_id) FILTER (a.patient_id <> o.patient_id) AS other_patients,
       count(DISTINCT workstation_id) AS workstation_count
FROM judged_orders o
LEFT JOIN distinct_access a ON a.user_id = o.user_id
 AND access_time >= order_ts - INTERVAL 15 MINUTE AND access_time < order_ts
GROUP BY ALL
