SELECT year(order_ts)::INT AS order_year, count(*) AS stored_rows, 15000 * count(*) AS estimated_rows
FROM load_event_table GROUP BY ALL
