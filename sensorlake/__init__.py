"""sensorlake: Spark-native processing of weather and air-quality sensor messages.

The package turns raw topic records (JSON sensor readings) into a typed time series,
labels readings with the producer's status rules, correlates sensor types per site in
sliding event-time windows, and maintains the resulting Parquet tables. Every
transformation is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs on batch tables and on Structured Streaming.

Subpackages:

* ``functions``  column expressions (time parsing and formatting, reading lookups,
  site keys, status rules)
* ``sources``    topic and table readers and writers (file-backed or Kafka topics,
  tolerant scans, compaction, partitioned writes, publishing)
* ``operators``  DataFrame operators (decoding, enrichment, correlation, quality,
  analytics, de-duplication and merges)
* ``streaming``  Structured Streaming jobs (the main job, streaming aggregates,
  stream de-duplication, alerts)
* ``plans``      ready-made queries over a folder of tables, one function per query
"""

__version__ = "0.1.0"
