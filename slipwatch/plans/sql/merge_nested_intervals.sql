WITH marked AS (
    SELECT *, (order_ts < max(retract_ts) OVER (
                  PARTITION BY patient_id ORDER BY order_ts, order_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS opens
    FROM eligible_orders WHERE retract_ts > order_ts
)
SELECT patient_id, seq::BIGINT AS seq, min(order_ts) AS start_ts, max(retract_ts) AS stop_ts,
       count(*) AS span_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY order_ts) AS seq FROM marked)
GROUP BY ALL
