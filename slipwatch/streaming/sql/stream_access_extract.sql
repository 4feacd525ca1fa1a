SELECT * FROM extract_access_logs
