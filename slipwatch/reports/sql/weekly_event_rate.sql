WITH weeks AS (
    SELECT week_begin, count(*) AS order_count, count(*) FILTER (is_event) AS event_count
    FROM judged_orders LEFT JOIN calendar_days ON calendar_date = order_ts::DATE GROUP BY ALL
)
SELECT *, 1e5 * event_count / order_count AS rate,
       (SELECT 1e5 * sum(t.event_count) / sum(t.order_count) FROM weeks t
        WHERE t.week_begin BETWEEN w.week_begin - INTERVAL 84 DAY AND w.week_begin) AS trailing_rate
FROM weeks w
