SELECT from_metric, to_metric, count(*) AS transition_count, count(*) FILTER (is_switch) AS switch_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_metric) AS transition_share
FROM action_steps GROUP BY from_metric, to_metric
