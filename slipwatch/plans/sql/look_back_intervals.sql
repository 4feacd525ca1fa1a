SELECT look_back, row_number() OVER (PARTITION BY look_back ORDER BY user_id, seq) AS interval_id,
       user_id, seq, min(start_ts) AS start_ts, max(stop_ts) AS stop_ts,
       count(DISTINCT order_id) AS event_count
FROM pull_windows GROUP BY look_back, user_id, seq
