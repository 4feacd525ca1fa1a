SELECT count(*) AS event_count FROM detect_retract_reorder
