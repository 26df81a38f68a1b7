"""Jobs: functions of ``(spark, data_dir)`` that read the stored tables and
compose operators into one result. Reference SQL for DuckDB sits beside the
jobs it states, as top-level constants over views named after the tables."""
