WITH months AS (
    SELECT first_day::DATE AS month_start, strftime(first_day, 'month %Y-%m') AS name
    FROM range(DATE '2021-01-01', DATE '2023-01-01', INTERVAL 1 MONTH) days(first_day)
), counted AS (
    SELECT month_start,
           (SELECT count(*) FROM run_orders WHERE run = name) AS order_count,
           (SELECT count(*) FROM run_matches WHERE run = name) AS event_count,
           (SELECT count(*) FROM run_checked_rows WHERE run = name AND NOT fits) AS bad_rows,
           (SELECT count(*) FROM run_checked_rows WHERE run = name) AS built_rows
    FROM months
)
SELECT * EXCLUDE (built_rows), if(bad_rows = 0, 'loaded', 'refused') AS status,
       if(bad_rows = 0, built_rows, 0) AS stored_rows
FROM counted
