"""DataFrame -> DataFrame steps of the ingest jobs and reports."""
