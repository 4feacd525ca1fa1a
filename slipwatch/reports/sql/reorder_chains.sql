WITH RECURSIVE walk(order_id, reached, hops) AS (
    SELECT order_id, reorder_id, 1::BIGINT FROM detect_retract_reorder
    UNION ALL
    SELECT w.order_id, e.reorder_id, hops + 1
    FROM walk w JOIN detect_retract_reorder e ON e.order_id = w.reached
)
SELECT w.order_id, reached AS final_order_id, hops, final.patient_id AS final_patient_id,
       final.patient_id = start.patient_id AS back_to_start
FROM walk w
JOIN logged_orders start ON start.order_id = w.order_id
JOIN logged_orders final ON final.order_id = w.reached
QUALIFY hops = max(hops) OVER (PARTITION BY w.order_id)
