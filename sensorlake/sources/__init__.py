"""Where data comes from and goes: the sensor topic (Kafka or a file-backed topic),
stored Parquet tables (scans, compaction, snapshots, partitioned writes) and the console."""
