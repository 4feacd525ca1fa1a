WITH open_days AS (
    SELECT log_date, count(*) AS open_intervals, count(DISTINCT user_id) AS open_users
    FROM (SELECT user_id,
                 unnest(generate_series(start_ts::DATE, stop_ts::DATE, INTERVAL 1 DAY))::DATE AS log_date
          FROM merge_intervals)
    GROUP BY ALL
), logged AS (
    SELECT access_time::DATE AS log_date,
           EXISTS (SELECT 1 FROM merge_intervals i
                   WHERE i.user_id = a.user_id AND access_time BETWEEN start_ts AND stop_ts) AS is_pulled
    FROM distinct_access a
)
SELECT log_date, open_intervals, open_users, count(is_pulled) AS log_rows,
       count(*) FILTER (is_pulled) AS pulled_rows, pulled_rows / nullif(log_rows, 0) AS pulled_share
FROM open_days LEFT JOIN logged USING (log_date)
GROUP BY log_date, open_intervals, open_users
