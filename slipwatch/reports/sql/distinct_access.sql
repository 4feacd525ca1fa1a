SELECT DISTINCT * FROM access_log
