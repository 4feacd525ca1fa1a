SELECT * EXCLUDE (workstation_id, deployment_id, audit_session_id) FROM access_log
