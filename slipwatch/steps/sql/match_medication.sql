SELECT order_id, taken_id AS reorder_id, gap AS reorder_period
FROM run_corrections WHERE run = 'whole' AND lane = 'medication' AND retract_period <= 10 AND gap <= 10
