"""Read-only reports on events, orders and the access log."""
