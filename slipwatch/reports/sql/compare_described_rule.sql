WITH described AS (
    SELECT o.order_id, first(r.order_id ORDER BY r.order_ts, r.order_id) AS described_reorder_id
    FROM eligible_orders o
    JOIN eligible_orders r
      ON r.user_id = o.user_id AND r.patient_id <> o.patient_id
     AND r.order_ts > o.retract_ts AND r.order_ts <= o.retract_ts + INTERVAL 600 SECOND
    WHERE o.retract_ts BETWEEN o.order_ts AND o.order_ts + INTERVAL 600 SECOND
      AND (r.dispensable_id = o.dispensable_id OR r.proc_id = o.proc_id)
      AND NOT EXISTS (SELECT 1 FROM eligible_orders b
                      WHERE b.user_id = o.user_id AND b.patient_id <> r.patient_id
                        AND b.order_ts > o.retract_ts AND b.order_ts < r.order_ts)
    GROUP BY ALL
)
SELECT order_id, described_reorder_id, reorder_id AS coded_reorder_id,
       CASE WHEN reorder_id IS NULL THEN 'described_only'
            WHEN described_reorder_id IS NULL THEN 'coded_only'
            WHEN described_reorder_id = reorder_id THEN 'same' ELSE 'other_reorder' END AS agreement
FROM described FULL JOIN detect_retract_reorder USING (order_id)
