SELECT user_role, n AS event_count,
       retracts[(50 * n + 99) // 100] AS retract_p50, retracts[(90 * n + 99) // 100] AS retract_p90,
       reorders[(50 * n + 99) // 100] AS reorder_p50, reorders[(90 * n + 99) // 100] AS reorder_p90
FROM (SELECT rtrim(user_role, ' ') AS user_role, count(*) AS n,
             list_sort(list(date_diff('microsecond', order_ts, retract_ts) / 1e6)) AS retracts,
             list_sort(list(date_diff('microsecond', retract_ts, reorder_ts) / 1e6)) AS reorders
      FROM detect_retract_reorder GROUP BY ALL)
