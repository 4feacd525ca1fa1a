WITH charts AS (
    SELECT DISTINCT ON (user_id, access_time) user_id, access_time, patient_id
    FROM access_log WHERE patient_id IS NOT NULL
    ORDER BY user_id, access_time, access_instant DESC, patient_id DESC
)
SELECT order_id, c.patient_id AS chart_patient_id, c.access_time AS chart_time,
       c.patient_id = o.patient_id AS same_patient
FROM eligible_orders o ASOF LEFT JOIN charts c ON c.user_id = o.user_id AND c.access_time < o.order_ts
