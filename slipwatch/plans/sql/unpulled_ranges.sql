WITH pieces AS (
    SELECT user_id, edge AS start_ts, lead(edge) OVER (PARTITION BY user_id ORDER BY edge) AS stop_ts
    FROM (SELECT DISTINCT user_id, unnest([window_start, window_stop]) AS edge FROM load_event_table)
), needed AS (
    SELECT p.* FROM pieces p
    JOIN load_event_table e
      ON e.user_id = p.user_id AND e.window_start <= p.start_ts AND p.stop_ts <= e.window_stop
    GROUP BY ALL HAVING min(e.order_ts) >= DATE '2022-01-01'
), marked AS (
    SELECT *, start_ts IS DISTINCT FROM lag(stop_ts) OVER (PARTITION BY user_id ORDER BY start_ts) AS opens
    FROM needed
)
SELECT user_id, min(start_ts) AS start_ts, max(stop_ts) AS stop_ts
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY start_ts) AS stretch FROM marked)
GROUP BY user_id, stretch
