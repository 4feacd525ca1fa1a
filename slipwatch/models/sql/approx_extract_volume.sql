SELECT log_year::INTEGER AS log_year, count(*) AS interval_count,
       (SELECT count(*) FROM join_access_intervals WHERE year(access_time) = years.log_year) AS estimated_rows
FROM (SELECT unnest(range(year(start_ts), year(stop_ts) + 1)) AS log_year FROM merge_intervals) years
GROUP BY years.log_year
