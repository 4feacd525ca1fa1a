-- Each step from one action to the next within a user's process.
SELECT user_id, access_time, lag(metric_id) OVER in_process AS from_metric, metric_id AS to_metric,
       lag(patient_id) OVER in_process <> patient_id AS is_switch
FROM (SELECT DISTINCT user_id, process_id, access_time, access_instant, metric_id, patient_id
      FROM access_log WHERE user_id IS NOT NULL AND metric_id IS NOT NULL)
WINDOW in_process AS (PARTITION BY user_id, process_id
                      ORDER BY access_time, access_instant, metric_id, patient_id NULLS FIRST)
QUALIFY from_metric IS NOT NULL
