-- The cohort of each search that some job runs, told apart by the column run.
SELECT 'whole' AS run, * FROM admissible_orders WHERE in_period
UNION ALL
SELECT strftime(order_ts, 'month %Y-%m'), * FROM admissible_orders WHERE in_period
UNION ALL
SELECT run, o.* FROM admissible_orders o JOIN search_periods ON order_ts >= first_day AND order_ts < end_day
