SELECT *, 0 AS status, NULL::INT AS error_number, NULL::VARCHAR AS error_message FROM merge_intervals
