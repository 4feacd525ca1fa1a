SELECT recent_patients, count(*) AS order_count, count(*) FILTER (is_event) AS event_count,
       1e5 * event_count / order_count AS rate
FROM (SELECT o.order_id, o.is_event, count(DISTINCT b.patient_id) AS recent_patients
      FROM judged_orders o
      LEFT JOIN judged_orders b ON b.user_id = o.user_id
       AND b.order_ts >= o.order_ts - INTERVAL 60 MINUTE AND b.order_ts < o.order_ts
      GROUP BY ALL)
GROUP BY recent_patients
