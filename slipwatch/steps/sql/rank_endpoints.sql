SELECT e.*, seq FROM filter_endpoints e JOIN pull_windows w ON look_back = 30 AND w.order_id = e.order_id
