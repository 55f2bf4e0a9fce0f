"""dnsflow: DNS query-log ingestion and analytics on Spark.

Raw resolver lines and JSON log envelopes come in as topic records
(``src_partition``, ``src_offset``, ``ingest_time``, ``msg_key``, ``value``).
The package turns them into typed events, classifies what it cannot use,
keeps daily and all-time counters, maintains keyed message and event tables
and search documents, and runs the same transformations as batch jobs or as
checkpointed Structured Streaming jobs.

Layout:

* ``functions``  column expressions: tokenising, epoch and time labels,
  JSON envelope checks.
* ``sources``    topic table schemas, batch and stream readers, record
  de-duplication.
* ``operators``  DataFrame -> DataFrame steps (extraction, validation,
  aggregation, latest-by-key, cell and document export).
* ``sinks``      idempotent per-batch table writers and client exporters.
* ``streaming``  long-running jobs built on ``foreachBatch``.
* ``plans``      one function per report or job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
