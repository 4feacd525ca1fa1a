WITH pairs AS (
    SELECT retract_limit, unnest([1, 2, 5, 10, 15, 30, 60]) AS reorder_limit
    FROM unnest([1, 2, 5, 10, 15, 30, 60]) limits(retract_limit)
)
SELECT retract_limit, reorder_limit, count(DISTINCT order_id) AS event_count,
       count(DISTINCT user_id) AS user_count
FROM pairs
LEFT JOIN run_corrections ON run = 'whole' AND retract_period <= retract_limit AND gap <= reorder_limit
GROUP BY ALL
