WITH taken AS (
    SELECT order_id, s.user_id, from_metric, to_metric, transition_share AS common_chance,
           order_ts - INTERVAL 30 DAY AS learn_from, order_ts - INTERVAL 15 MINUTE AS learn_until
    FROM detect_retract_reorder e
    JOIN action_steps s ON s.user_id = e.user_id
     AND access_time >= order_ts - INTERVAL 15 MINUTE AND access_time < order_ts
    JOIN metric_transitions USING (from_metric, to_metric)
), judged AS (
    SELECT *, (own_steps + 10 * common_chance) / (own_departures + 10) AS own_chance
    FROM taken t, LATERAL (
        SELECT count(*) AS own_departures, count(*) FILTER (h.to_metric = t.to_metric) AS own_steps
        FROM action_steps h
        WHERE h.user_id = t.user_id AND h.from_metric = t.from_metric
          AND h.access_time >= t.learn_from AND h.access_time < t.learn_until)
)
SELECT order_id, e.user_id, count(own_chance) AS step_count,
       count(*) FILTER (own_steps = 0) AS novel_steps, avg(log2(1 / own_chance)) AS surprisal,
       avg(log2(common_chance / own_chance)) AS excess_surprisal
FROM detect_retract_reorder e LEFT JOIN judged USING (order_id)
GROUP BY ALL
