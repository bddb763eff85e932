"""Readers, fixed schemas, ingestion with quarantine, request parsing and sinks."""
