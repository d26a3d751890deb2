SELECT * EXCLUDE (log_id, notes) FROM audit_history ORDER BY run_at DESC, log_id DESC LIMIT 50
