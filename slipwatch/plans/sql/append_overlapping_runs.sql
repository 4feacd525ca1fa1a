SELECT order_id, order_kind, count(*) AS stored_rows, count(DISTINCT stored) AS distinct_rows
FROM (SELECT * EXCLUDE (run) FROM run_checked_rows WHERE fits AND run IN ('first', 'second')) stored
GROUP BY ALL
