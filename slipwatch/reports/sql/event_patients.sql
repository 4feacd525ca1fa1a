-- The events with the patients of the order and of the reorder.
SELECT e.*, o.patient_id, r.patient_id AS reorder_patient_id
FROM detect_retract_reorder e
JOIN logged_orders o ON o.order_id = e.order_id
JOIN logged_orders r ON r.order_id = e.reorder_id
