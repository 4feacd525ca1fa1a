SELECT order_id, CASE WHEN order_id IN (SELECT order_id FROM proc_orders) THEN 'Procedure'
                      WHEN order_id IN (SELECT order_id FROM med_orders) THEN 'Medication'
                      ELSE '???' END AS order_type
FROM detect_retract_reorder
