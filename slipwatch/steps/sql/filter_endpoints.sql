SELECT * EXCLUDE (is_outer) FROM unpivot_endpoints WHERE is_outer
