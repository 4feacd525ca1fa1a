SELECT order_id, med_next.id AS own_successor_id, med_taken.id AS batch_successor_id
FROM run_candidates WHERE run = 'whole' AND dispensable_id IS NOT NULL
