SELECT order_id, a.user_id AS viewer_id, count(*) AS access_rows, min(access_time) AS first_access
FROM event_patients e
JOIN distinct_access a ON a.patient_id = e.patient_id AND a.user_id <> e.user_id
 AND access_time BETWEEN order_ts AND retract_ts
GROUP BY ALL
