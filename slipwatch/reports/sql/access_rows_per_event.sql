SELECT e.order_id, e.user_id, count(access_time) AS access_rows,
       count(*) FILTER (access_time < e.order_ts) AS rows_before_order,
       count(*) FILTER (a.patient_id = e.patient_id) AS wrong_patient_rows
FROM event_patients e
LEFT JOIN distinct_access a ON a.user_id = e.user_id
 AND access_time BETWEEN e.reorder_ts - INTERVAL 30 DAY AND e.reorder_ts + INTERVAL 12 HOUR
GROUP BY ALL
