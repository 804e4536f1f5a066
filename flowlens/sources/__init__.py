"""Readers and writers: parquet tables, replay CSV lines, flow messages, sinks."""
