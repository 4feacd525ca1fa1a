WITH paused AS (
    SELECT *, access_time - lag(access_time) OVER (PARTITION BY user_id ORDER BY access_time) AS pause
    FROM distinct_access WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND)
                  OVER (PARTITION BY user_id ORDER BY access_time) AS session_no
    FROM paused
), compared AS (
    SELECT *, lag(patient_id) OVER (PARTITION BY user_id, session_no, patient_id IS NULL
                                    ORDER BY access_time, access_instant, patient_id) AS last_patient_id
    FROM numbered
)
SELECT user_id, min(access_time) AS start_ts, max(access_time) AS stop_ts, count(*) AS access_rows,
       count(DISTINCT patient_id) AS patient_count,
       count(*) FILTER (patient_id <> last_patient_id) AS patient_switches
FROM compared GROUP BY user_id, session_no
