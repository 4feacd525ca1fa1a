SELECT order_id, order_ts, max(reorder_id) FILTER (run = 'whole') AS long_reorder_id,
       max(reorder_id) FILTER (run LIKE 'month %') AS monthly_reorder_id,
       CASE WHEN monthly_reorder_id IS NULL THEN 'lost'
            WHEN long_reorder_id IS NULL THEN 'gained' ELSE 'changed' END AS difference
FROM run_matches GROUP BY order_id, order_ts
HAVING long_reorder_id IS DISTINCT FROM monthly_reorder_id
