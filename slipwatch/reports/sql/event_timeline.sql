SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY access_time, access_instant,
                          metric_id NULLS FIRST, a.patient_id NULLS FIRST) AS step_no,
       access_time, metric_id,
       CASE WHEN a.patient_id IS NULL THEN 'none' WHEN a.patient_id = e.patient_id THEN 'order'
            WHEN a.patient_id = e.reorder_patient_id THEN 'reorder' ELSE 'other' END AS chart
FROM event_patients e
JOIN (SELECT DISTINCT user_id, access_time, access_instant, metric_id, patient_id FROM access_log) a
  ON a.user_id = e.user_id
 AND access_time BETWEEN order_ts - INTERVAL 5 MINUTE AND order_ts + INTERVAL 20 MINUTE
