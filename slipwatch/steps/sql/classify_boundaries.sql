WITH placed AS (
    SELECT order_id, user_id, start_ts, stop_ts, seq,
           row_number() OVER (PARTITION BY user_id ORDER BY start_ts, order_id) AS place
    FROM pull_windows WHERE look_back = 30
)
SELECT w.order_id, w.user_id, w.start_ts, w.stop_ts,
       coalesce(date_diff('hour', earlier.stop_ts, w.start_ts), 0) AS hours_since_previous,
       coalesce(date_diff('hour', w.stop_ts, later.start_ts), 0) AS hours_until_next,
       w.seq IS DISTINCT FROM earlier.seq AS opens, w.seq IS DISTINCT FROM later.seq AS closes
FROM placed w
LEFT JOIN placed earlier ON earlier.user_id = w.user_id AND earlier.place = w.place - 1
LEFT JOIN placed later ON later.user_id = w.user_id AND later.place = w.place + 1
