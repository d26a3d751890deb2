SELECT * FROM incremental_log
