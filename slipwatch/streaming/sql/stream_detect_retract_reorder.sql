SELECT * FROM detect_retract_reorder
