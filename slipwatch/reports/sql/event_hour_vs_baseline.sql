WITH hours AS (
    SELECT user_id, date_trunc('hour', access_time) AS hour_start, count(*) AS n
    FROM distinct_access GROUP BY ALL
), event_hours AS (
    SELECT order_id, e.user_id, date_trunc('hour', order_ts) AS event_hour, coalesce(n, 0) AS hour_rows
    FROM detect_retract_reorder e
    LEFT JOIN hours h ON h.user_id = e.user_id AND hour_start = date_trunc('hour', order_ts)
)
SELECT order_id, hour_rows, count(n) AS baseline_hours, avg(n) AS baseline_mean,
       hour_rows / avg(n) AS load_ratio, avg((n < hour_rows)::INT) AS quieter_share
FROM event_hours e
LEFT JOIN hours h ON h.user_id = e.user_id
 AND hour_start >= event_hour - INTERVAL 720 HOUR AND hour_start < event_hour
GROUP BY order_id, hour_rows
