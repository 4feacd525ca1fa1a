-- The events' windows under each look-back, with the number of the interval that they fall in.
WITH windows AS (
    SELECT DISTINCT look_back, user_id, order_id, reorder_ts - to_days(look_back) AS start_ts,
           window_stop AS stop_ts
    FROM (SELECT *, unnest([1, 7, 14, 30, 60]) AS look_back FROM load_event_table)
), marked AS (
    SELECT *, (date_trunc('hour', start_ts) < date_trunc('hour', lag(stop_ts) OVER by_start))
                  IS NOT TRUE AS opens
    FROM windows WINDOW by_start AS (PARTITION BY look_back, user_id ORDER BY start_ts, order_id)
)
SELECT *, sum(opens::INT) OVER (PARTITION BY look_back, user_id ORDER BY start_ts)::BIGINT AS seq
FROM marked
