SELECT count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT reorder_id) AS distinct_reorders,
       count(DISTINCT encounter_id) AS distinct_encounters,
       count(DISTINCT reorder_encounter_id) AS distinct_reorder_encounters
FROM event_detail
