"""Reports and jobs, one function per result, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the topic tables as ``<topic>.parquet``.
Jobs that write tables or checkpoints put them under the session's
``spark.checkpoint.dir`` (a shared, fault-tolerant folder on a cluster).
"""
