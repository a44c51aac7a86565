"""Jobs: functions of (spark, data_dir) that read the raw tables and compose operators."""
