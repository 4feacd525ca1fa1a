SELECT *, CASE WHEN detail_rows = 0 THEN 'dropped' WHEN stored_rows = 0 THEN 'rejected'
               WHEN stored_rows > 1 THEN 'multiplied' ELSE 'kept' END AS fate
FROM (SELECT order_id,
             (SELECT count(*) FROM event_detail WHERE order_id = e.order_id) AS detail_rows,
             (SELECT count(*) FROM build_event_table WHERE order_id = e.order_id) AS built_rows,
             (SELECT count(*) FROM load_event_table WHERE order_id = e.order_id) AS stored_rows
      FROM detect_retract_reorder e)
