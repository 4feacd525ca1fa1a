SELECT order_id, proc_next.id AS own_successor_id, proc_taken.id AS batch_successor_id
FROM run_candidates WHERE run = 'whole' AND proc_id IS NOT NULL
