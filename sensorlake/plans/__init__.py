"""Ready-made queries over a folder of stored tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet`` (``sensor_messages``, ``enriched_archive``, ``aggregated_archive``,
``sites``), and returns a DataFrame. Batch queries are lazy; streaming queries run their
stream to completion and return the table they wrote.
"""
