"""Scans and sinks: project tables, the survey CSV, ingest and publishing."""
